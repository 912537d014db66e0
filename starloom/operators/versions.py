"""Versioned records: deduplication, validity ranges and as-of joins.

Validity ranges are inclusive at both ends, and a null end date marks the current version.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    date_add,
    date_sub,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    spark_partition_id,
    when,
)

from starloom.functions.ordering import (
    Preference,
    ascending,
    most_preferred,
    prefer_latest_date,
)
from starloom.functions.predicates import holds
from starloom.operators.joins import lookup
from starloom.session import shuffle_partitions
from starloom.sources.scratch import materialize

# Up to this many periods per key, it is cheapest to compare each row against all of them.
_SHORT_HISTORY_THRESHOLD = 256


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], preference: Preference
) -> DataFrame:
    """Keep the most preferred row per key, breaking ties by the smallest non-key values.

    Each task shuffles at most one row per key, and selecting only the keys skips the ranking.
    """
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        most_preferred(value_cols, preference).alias("_best")
    )
    return deduplicated.select(
        *(name if name in keys else f"_best.{name}" for name in df.columns)
    )


def filter_current_versions(versions: DataFrame, end: str) -> DataFrame:
    """Return the versions with no end date."""
    return versions.filter(isnull(end))


def with_validity_end(
    versions: DataFrame,
    keys: Sequence[str],
    start: str,
    tiebreakers: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the day before the next version's start; null if there is none or it has no start.

    Versions within a key are ordered by ``start`` and then ``tiebreakers``, with nulls last.
    """
    with_lead = _with_adjacent_value(versions, keys, [start], tiebreakers, lead, start)
    return with_lead.withColumn(output_col, date_sub("_neighbour", 1)).drop(
        "_neighbour"
    )


def with_previous_end(
    versions: DataFrame, keys: Sequence[str], start: str, end: str, output_col: str
) -> DataFrame:
    """Add the previous version's end date, ordering by start and end with nulls last."""
    with_lag = _with_adjacent_value(versions, keys, [start, end], [], lag, end)
    return with_lag.withColumnRenamed("_neighbour", output_col)


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    validity_cols: tuple[str, str],
    tiebreakers: Preference,
    history_threshold: int = _SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Join each row to the attributes of the single version of its key valid on ``date_col``.

    Overlapping versions are resolved by latest start date, then by ``tiebreakers``. This happens
    before the join, so input rows are never duplicated or re-aggregated.
    """
    periods = materialize(
        _build_disjoint_periods(versions, key, *validity_cols, tiebreakers)
    )
    return join_periods(df, periods, key, date_col, ("_from", "_to"), history_threshold)


def join_periods(
    df: DataFrame,
    periods: DataFrame,
    key: str,
    date_col: str,
    validity_cols: tuple[str, str],
    history_threshold: int = _SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Like ``join_as_of``, but for materialized ``periods`` that do not overlap within a key.

    Keys with more than ``history_threshold`` periods are looked up once per date, not once per row.
    """
    start, end = validity_cols
    in_period = (col(date_col) >= col(start)) & ~holds(col(date_col) > col(end))

    def lookup_period(dated_df: DataFrame) -> DataFrame:
        return lookup(dated_df, periods, [key], also=in_period).drop(start, end)

    long_history_keys = (
        periods.groupBy(key)
        .count()
        .filter(col("count") > history_threshold)
        .select(key)
    )
    if long_history_keys.isEmpty():
        return lookup_period(df)
    long_history_keys = materialize(long_history_keys)
    long_history_df, short_history_df = (
        lookup(df, long_history_keys, [key], how) for how in ("semi", "anti")
    )
    daily_matches = materialize(
        lookup_period(long_history_df.select(key, date_col).distinct())
    )
    return lookup_period(short_history_df).unionByName(
        lookup(long_history_df, daily_matches, [key, date_col])
    )


def _build_disjoint_periods(
    versions: DataFrame, key: str, start: str, end: str, tiebreakers: Preference
) -> DataFrame:
    """Split each key's timeline at every start and end; keep the preferred version per period."""
    start_date, end_date = col(start), col(end)
    valid_versions = versions.filter(
        isnotnull(key) & start_date.isNotNull() & ~holds(end_date < start_date)
    )
    ranges = deduplicate_by_key(valid_versions, [key, start, end], tiebreakers)
    # Each key now has one row per distinct range, so the number of dates bounds its window size.
    key_window = Window.partitionBy(key)
    boundaries = array_union(
        collect_set(start_date).over(key_window),
        collect_set(date_add(end_date, 1)).over(key_window),
    )
    period_starts = F.filter(
        "_cuts", lambda boundary: (boundary >= start_date) & ~holds(boundary > end_date)
    )
    candidates = (
        ranges.withColumn("_cuts", boundaries)
        .withColumn("_from", explode(period_starts))
        .drop("_cuts")
    )
    periods = deduplicate_by_key(
        candidates, [key, "_from"], prefer_latest_date(start) + tiebreakers
    )
    day_before_next = date_sub(lead("_from").over(key_window.orderBy("_from")), 1)
    return periods.withColumn("_to", least(end_date, day_before_next)).drop(start, end)


def _with_adjacent_value(
    df: DataFrame,
    keys: Sequence[str],
    date_cols: Sequence[str],
    tiebreakers: Sequence[str],
    offset_fn: Callable[[Column | str], Column],
    value_col: str,
) -> DataFrame:
    """Add ``_neighbour``: the per-key lead or lag of ``value_col``, one of the sort ``date_cols``.

    A single window per key would sort a skewed key in one task. Instead, rows with equal dates are
    first ordered within slices. A row with an adjacent row there can use its own value, since their
    dates are equal. Only each slice's boundary row enters the per-key window, so the window size is
    bounded by the number of distinct dates rather than the row count.
    """
    order_by = ascending(*date_cols, *tiebreakers)
    num_slices = shuffle_partitions(df.sparkSession)
    slice_window = Window.partitionBy(*keys, *date_cols, "_slice").orderBy(*order_by)
    flagged = df.withColumn("_slice", spark_partition_id() % num_slices).withColumn(
        "_inner",
        when(
            offset_fn("_slice").over(slice_window).isNotNull(),
            F.hash(*date_cols, "_slice"),
        ),
    )
    boundary_window = Window.partitionBy(*keys, "_inner").orderBy(*order_by)
    adjacent_value = when(
        isnull("_inner"), offset_fn(value_col).over(boundary_window)
    ).otherwise(col(value_col))
    return flagged.select(*df.columns, adjacent_value.alias("_neighbour"))
