"""Equi-joins that handle key skew on either side.

A lookup table is broadcast only after its size has been checked. Larger tables use a shuffle join
with every skewed key salted. Spark's adaptive skew handling is not sufficient on its own: it cannot
split the right side of a left join, or a join with an input that ends in an aggregate.
Rows that need only the table's hot keys, or that definitely have no match, can skip the shuffle.

Join keys must have the same names on both sides, and null keys never match. The checks run eagerly
when an operator is called, so inputs that are expensive to compute should be materialized first.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, struct

from starloom.concurrency import run_once, run_concurrently
from starloom.functions.predicates import any_missing
from starloom.operators.popularity import HotKeySubset, find_hot_key_subset
from starloom.operators.salting import (
    SALT_COLUMNS,
    SLICE_COUNT_COLUMNS,
    find_skewed_keys,
    is_skewed_on_both_sides,
    sample_keys,
    with_salts,
)
from starloom.operators.sifting import split_by_bloom_filter
from starloom.operators.sizing import (
    get_broadcast_threshold,
    fits_auto_broadcast,
    measure_table_bytes,
)
from starloom.session import broadcast_bytes, shuffle_partitions
from starloom.sources.scratch import materialize

JoinType = Literal["left", "inner", "semi", "anti"]

_MAX_UNPACKED_COLUMNS = 12

log = logging.getLogger(__name__)


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: JoinType = "left",
    also: Column | None = None,
    few_match: bool = False,
) -> DataFrame:
    """Equi-join ``df`` to ``table``, with an optional extra join condition ``also``.

    The result has the columns of ``df``, then the table's non-key columns for left and inner joins.
    With ``few_match``, only rows that may match are shuffled, at the cost of scanning ``df`` twice.
    """
    plan = _choose_join_strategy(
        _JoinPlan(table, on, how, also), partial(sample_keys, df, on)
    )
    if plan.is_local or not few_match:
        return plan.apply(df)
    candidates_df, unmatched_df = split_by_bloom_filter(df, table.select(*on))
    if how in ("inner", "semi"):
        return plan.apply(candidates_df)
    return plan.apply(candidates_df).unionByName(unmatched_df, allowMissingColumns=True)


def enrich(df: DataFrame, *lookups: tuple[DataFrame, str]) -> DataFrame:
    """Left-join several (table, join key) pairs. Duplicate keys in a table multiply rows."""
    if sum(len(table.columns) - 1 for table, _ in lookups) <= _MAX_UNPACKED_COLUMNS:
        return _left_join_all(df, lookups)
    # For wide lookups, pack each table's columns into one struct and unpack them after the joins.
    packed = [
        (
            table.select(key, struct(*table.drop(key).columns).alias(f"_packed_{idx}")),
            key,
        )
        for idx, (table, key) in enumerate(lookups)
    ]
    unpacked_cols = (f"_packed_{idx}.*" for idx in range(len(lookups)))
    return _left_join_all(df, packed, are_wide=True).select(*df.columns, *unpacked_cols)


def _left_join_all(
    df: DataFrame, lookups: Sequence[tuple[DataFrame, str]], are_wide: bool = False
) -> DataFrame:
    keys = sorted({key for _, key in lookups})
    get_shared_sample = run_once(lambda: materialize(sample_keys(df, keys)))
    columns = df.columns + [
        name for table, key in lookups for name in table.columns if name != key
    ]
    are_independent = len(keys) == len(lookups) and len(set(columns)) == len(columns)

    def plan_join(table: DataFrame, key: str) -> _JoinPlan:
        plan = _choose_join_strategy(_JoinPlan(table, [key]), get_shared_sample)
        return (
            _with_hot_key_broadcast(plan, get_shared_sample)
            if are_independent
            else plan
        )

    plans = run_concurrently(
        df.sparkSession, [partial(plan_join, *pair) for pair in lookups]
    )
    if are_wide and are_independent:
        # Run broadcast joins last so that the columns they add are never shuffled.
        plans.sort(key=lambda plan: plan.is_local)
    enriched_df, joined_keys = df, []
    for plan in plans:
        if plan.is_local and plan.keys in joined_keys:
            # Joining two tables on the same key multiplies their matches. Without a shuffle
            # between the joins, a row's entire fan-out would be produced in a single task.
            enriched_df = enriched_df.repartition(shuffle_partitions(df.sparkSession))
        enriched_df = plan.apply(enriched_df)
        joined_keys.append(plan.keys)
    for plan in plans:
        if plan.popular:
            enriched_df = plan.popular.fill_in(enriched_df)
    return enriched_df


@dataclass(frozen=True)
class _JoinPlan:
    """A join to apply to a left side. Hot-key (``popular``) matches must be filled in afterwards."""

    table: DataFrame
    keys: Sequence[str]
    how: JoinType = "left"
    also: Column | None = None
    hint: str | None = None
    is_local: bool = False
    dominant: DataFrame | None = None
    size: int = 0
    popular: HotKeySubset | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        if self.popular:
            bypass_df, remaining_df = self.popular.split(df)
            return self.plain(remaining_df).unionByName(
                bypass_df, allowMissingColumns=True
            )
        return self.plain(df) if self.dominant is None else self.salted(df)

    def plain(self, df: DataFrame) -> DataFrame:
        aliases = {key: f"_twin_{key}" for key in self.keys}
        condition = expr(
            " AND ".join(f"`{key}` = `{alias}`" for key, alias in aliases.items())
        )
        if self.also is not None:
            condition &= self.also
        table = self.table.hint(self.hint) if self.hint else self.table
        return df.join(table.withColumnsRenamed(aliases), condition, self.how).drop(
            *aliases.values()
        )

    def salted(self, df: DataFrame) -> DataFrame:
        salt_args = self.dominant, self.keys, is_skewed_on_both_sides(self.dominant)
        table = with_salts(self.table, "right", *salt_args).drop(
            *SLICE_COUNT_COLUMNS.values()
        )
        salted_plan = replace(
            self,
            table=table.withColumn("_matched", lit(True)),
            keys=[*self.keys, *SALT_COLUMNS.values()],
        )
        joined_df = salted_plan.plain(with_salts(df, "left", *salt_args))
        if self.how == "left":
            # A key skewed on the right always has matches, so drop misses from empty salt buckets.
            joined_df = joined_df.filter(
                isnotnull("_matched") | (col(SLICE_COUNT_COLUMNS["right"]) == 1)
            )
        return joined_df.drop(
            *SLICE_COUNT_COLUMNS.values(), *SALT_COLUMNS.values(), "_matched"
        )


def _choose_join_strategy(
    plan: _JoinPlan, sample_left: Callable[[], DataFrame]
) -> _JoinPlan:
    """Choose the cheapest safe join strategy. Sample the left side only if the table is large."""
    spark = plan.table.sparkSession
    table = plan.table.filter(~any_missing(*plan.keys))
    if fits_auto_broadcast(table):
        return replace(plan, table=table, is_local=True)
    size = measure_table_bytes(table)
    if size <= get_broadcast_threshold(spark):
        return replace(plan, table=table, hint="broadcast", is_local=True)

    if plan.how in ("semi", "anti") and plan.also is None:
        table = table.select(*plan.keys).distinct()
    # If the table's partitions fit in memory, a shuffle hash join avoids sorting the left side.
    fits_hash_join = size <= broadcast_bytes(spark) * shuffle_partitions(spark)
    plan = replace(
        plan, table=table, hint="shuffle_hash" if fits_hash_join else "merge"
    )
    # Replicating a left row across right-side salt buckets is safe only if every match is emitted.
    can_split_right = plan.how == "inner" or (plan.how == "left" and plan.also is None)
    right_sample_df = sample_keys(
        table if can_split_right else table.limit(0), plan.keys
    )
    skewed_df = find_skewed_keys(sample_left(), right_sample_df, plan.keys)
    log.info(
        "shuffle join on %s with %d bytes; salted: %s",
        plan.keys,
        size,
        skewed_df is not None,
    )
    return replace(plan, dominant=skewed_df, size=size)


def _with_hot_key_broadcast(
    plan: _JoinPlan, sample_left: Callable[[], DataFrame]
) -> _JoinPlan:
    """Broadcast a large table's hot keys instead of salting, if they cover every skewed key."""
    skewed_df = plan.dominant
    if plan.is_local or (
        skewed_df and skewed_df.filter(col(SLICE_COUNT_COLUMNS["right"]) > 1).first()
    ):
        return plan
    hot_subset = find_hot_key_subset(plan.table, plan.size, *plan.keys, sample_left())
    if hot_subset and skewed_df and not hot_subset.split(skewed_df)[1].isEmpty():
        return plan
    return replace(plan, popular=hot_subset)
