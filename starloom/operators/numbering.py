"""Row numbers, ranks and running totals that avoid moving a whole table or group to one task.

Rows are range-partitioned and materialized, because sampled range bounds differ between
evaluations. Each partition is then processed independently and offset by the preceding totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from starloom.functions.predicates import all_of
from starloom.operators.joins import lookup
from starloom.session import slice_rows
from starloom.sources.scratch import materialize


def sort_evenly(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort globally, spreading long runs of equal sort keys across several partitions."""
    with_origin = df.withColumn("_origin", spark_partition_id())
    return with_origin.orderBy(*order_by, "_origin").drop("_origin")


def number_rows(
    df: DataFrame, order_by: Sequence[Column], output_col: str, first: int = 1
) -> DataFrame:
    """Prepend a consecutive bigint row number, starting at ``first`` in the given order."""
    sorted_df = _materialize_sorted_partitions(df, order_by)
    # Collects one row per partition, so the result is bounded by the shuffle partition count.
    partition_stats = (
        sorted_df.groupBy("_slice").agg(F.min("_position"), count("*")).collect()
    )
    offsets = [0] * (1 + max((stats[0] for stats in partition_stats), default=0))
    for partition_id, min_position, row_count in sorted(partition_stats):
        offsets[partition_id] = first - min_position
        first += row_count
    offset = get(expr(f"array({', '.join(f'{n}L' for n in offsets)})"), col("_slice"))
    return sorted_df.select((col("_position") + offset).alias(output_col), *df.columns)


def number_within(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a consecutive bigint row number that starts at 1 in each group."""
    return running_total(df, keys, order_by, lit(1), output_col)


def rank_descending(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a rank: 1 plus the number of rows with a greater non-null value. Ties share a rank."""
    numbered = number_rows(df, [desc(value_col)], output_col)
    ranks = numbered.groupBy(value_col).agg(F.min(output_col).alias(output_col))
    return lookup(numbered.drop(output_col), ranks, [value_col])


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of a non-null ``value`` per group, including the current row.

    Group sizes are checked first; if all groups are small enough, a regular window is used.
    """
    max_group_size = df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    running_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if max_group_size <= slice_rows(df.sparkSession):
        return df.withColumn(
            output_col,
            F.sum(value).over(running_window.partitionBy(*keys).orderBy(*order_by)),
        )

    sorted_df = _materialize_sorted_partitions(df, [*map(col, keys), *order_by])
    group_cols = ["_slice", *keys]
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start earlier, so at most one row each is broadcast.
    offsets = (
        sorted_df.groupBy(*group_cols)
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            struct(*group_cols).alias("_into"),
            F.sum("_subtotal").over(prior_window).alias("_carry"),
        )
        .filter(isnotnull("_carry"))
    )
    join_condition = all_of(
        col(name).eqNullSafe(col("_into")[name]) for name in group_cols
    )
    local_total = F.sum(value).over(
        running_window.partitionBy(*group_cols).orderBy("_position")
    )
    return sorted_df.join(broadcast(offsets), join_condition, "left").select(
        *df.columns, (local_total + coalesce("_carry", lit(0))).alias(output_col)
    )


def _materialize_sorted_partitions(
    df: DataFrame, order_by: Sequence[Column]
) -> DataFrame:
    position_cols = {
        "_slice": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    return materialize(sort_evenly(df, order_by).withColumns(position_cols))
