"""Connected components, computed by hooking each node to its smallest neighbour and contracting.

Every two contractions at least halve the number of non-isolated nodes, and pointer jumping flattens
a chain in a logarithmic number of steps. Neighbours are aggregated rather than collected into
lists, so a high-degree node or giant component never ends up in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least

from starloom.operators.joins import enrich, lookup
from starloom.operators.stacking import union_by_name
from starloom.sources.scratch import materialize

_HOPS_PER_STEP = 3


def build_star_edges(
    members_df: DataFrame, keys: Sequence[str], node_col: str
) -> DataFrame:
    """Build an edge between each group's smallest node and every other member of the group."""
    groups_df = members_df.groupBy(*keys).agg(
        F.min(node_col).alias("_hub"), F.max(node_col).alias("_last")
    )
    hubs_df = materialize(groups_df.filter(col("_hub") < col("_last")).drop("_last"))
    return lookup(members_df, hubs_df, keys, "inner").select(node_col, "_hub")


def with_component(
    nodes_df: DataFrame, node_col: str, edges_df: DataFrame, output_col: str
) -> DataFrame:
    """Add a component id: the smallest node reachable via the undirected two-column ``edges_df``."""
    edges_df = _canonicalize_edges(edges_df.toDF("node", "parent"))
    forests = []
    while not edges_df.isEmpty():
        forest_df = _compress_paths(
            edges_df.groupBy("node").agg(F.min("parent").alias("parent"))
        )
        forests.append(forest_df)
        endpoints = edges_df.columns
        rooted_df = enrich(
            edges_df, *((forest_df.toDF(c, f"{c}_root"), c) for c in endpoints)
        )
        edges_df = _canonicalize_edges(
            rooted_df.select(*(coalesce(f"{c}_root", c).alias(c) for c in endpoints))
        )
    if not forests:
        return nodes_df.withColumn(output_col, col(node_col))
    roots_df = (
        _compress_paths(union_by_name(forests)) if len(forests) > 1 else forests[0]
    )
    return lookup(nodes_df, roots_df.toDF(node_col, output_col), [node_col]).withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from larger to smaller node, deduplicate and materialize."""
    non_loop_df = edges_df.filter(col("node") != col("parent"))
    directed_df = non_loop_df.select(
        greatest("node", "parent"), least("node", "parent")
    )
    return materialize(directed_df.toDF("node", "parent").distinct())


def _compress_paths(forest_df: DataFrame) -> DataFrame:
    """Point every node in a forest directly at its root. Roots have no row."""
    forest_df = materialize(forest_df)
    while True:
        ancestors_df = forest_df.toDF("parent", "above")
        for _ in range(_HOPS_PER_STEP):
            joined_df = lookup(
                forest_df.select("node", "parent"), ancestors_df, ["parent"]
            )
            forest_df = joined_df.withColumn("parent", coalesce("above", "parent"))
        materialized_df = materialize(forest_df)
        forest_df = materialized_df.select("node", "parent")
        if materialized_df.filter(isnotnull("above")).isEmpty():
            return forest_df
