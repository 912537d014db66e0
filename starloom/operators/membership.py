"""Referential integrity checks: whether a child table's keys exist in a parent table.

A parent is passed as a single-column DataFrame of keys, which may contain duplicates and nulls.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, isnotnull, isnull, lit, struct

from starloom.operators.joins import enrich
from starloom.operators.sizing import fits_auto_broadcast, fits_broadcast
from starloom.sources.scratch import materialize


def flag_orphans(
    child_df: DataFrame, flags: Mapping[str, tuple[str, DataFrame]]
) -> DataFrame:
    """Add a boolean column per (key column, parent) pair, true when the key is not in the parent.

    A null key is always an orphan. For a large parent, only the child's distinct keys are shuffled,
    and the few missing keys are then joined back to the child rows.
    """
    lookups, flag_exprs = [], {}
    for flag, (key, parent_df) in flags.items():
        parent_keys_df = parent_df.toDF(key).distinct()
        if not fits_auto_broadcast(parent_keys_df):
            parent_keys_df = materialize(parent_keys_df)
        if fits_broadcast(parent_keys_df):
            lookup_df, match_is_orphan = parent_keys_df, False
        else:
            missing_df = filter_unmatched_groups(
                child_df.select(key).distinct(), key, parent_keys_df
            )
            lookup_df = materialize(missing_df)
            match_is_orphan = True
        lookups.append((lookup_df.withColumn(flag, lit(match_is_orphan)), key))
        flag_exprs[flag] = isnull(key) | coalesce(flag, lit(not match_is_orphan))
    return enrich(child_df, *lookups).withColumns(flag_exprs)


def find_orphans(child_df: DataFrame, key: str, parent_df: DataFrame) -> DataFrame:
    """Return the child rows whose key is null or not in the parent."""
    return (
        flag_orphans(child_df, {"_orphan": (key, parent_df)})
        .filter("_orphan")
        .drop("_orphan")
    )


def filter_matched_groups(
    groups_df: DataFrame, key: str, parent_df: DataFrame
) -> DataFrame:
    """Return the rows whose key is in the parent. Expects an aggregate with few rows per key."""
    return (
        _outer_join_parent(groups_df, key, parent_df)
        .filter("_known")
        .select(*groups_df.columns)
    )


def filter_unmatched_groups(
    groups_df: DataFrame, key: str, parent_df: DataFrame
) -> DataFrame:
    """Return the rows that ``filter_matched_groups`` drops, including those with a null key."""
    return (
        _outer_join_parent(groups_df, key, parent_df)
        .filter(isnull("_known"))
        .select(*groups_df.columns)
    )


def _outer_join_parent(
    groups_df: DataFrame, key: str, parent_df: DataFrame
) -> DataFrame:
    """Left-join the parent keys, since Spark may push a semi or anti join below the aggregation."""
    keys_df = parent_df.toDF(key).distinct().withColumn("_known", lit(True))
    return groups_df.join(
        keys_df if fits_auto_broadcast(keys_df) else keys_df.hint("merge"), key, "left"
    )


def is_definite_orphan(key: str, parent_df: DataFrame) -> Column:
    """Return whether an orphan also satisfies SQL's NOT IN, which treats null as unknown."""
    counts = struct(count("*").alias("rows"), count(parent_df.columns[0]).alias("keys"))
    summary = parent_df.agg(counts).scalar()
    return (summary["rows"] == 0) | (
        isnotnull(key) & (summary["rows"] == summary["keys"])
    )


def not_in(child_df: DataFrame, key: str, parent_df: DataFrame) -> DataFrame:
    """Filter with SQL NOT IN semantics, without having to broadcast the whole parent."""
    return find_orphans(child_df, key, parent_df).filter(
        is_definite_orphan(key, parent_df)
    )
