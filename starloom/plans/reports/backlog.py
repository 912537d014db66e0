"""Daily backlog of lines that were ordered but not yet shipped.

To avoid exploding each line into one row per open day, a line adds a positive delta to each metric
on its first day and a negative delta on its ship date. A running total gives the daily values.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from starloom.functions.aggregates import total
from starloom.operators.filtering import where_computed
from starloom.operators.stacking import union_by_name
from starloom.plans.layers.gold import ROW_WEIGHT
from starloom.plans.quality.silver_checks import EARLIEST_PLAUSIBLE_DAY
from starloom.plans.reports.sales import apply_row_weights
from starloom.sources.scratch import materialize

_BACKLOG_METRICS = ["open_lines", "open_orders", "open_amount", "overdue_lines"]


def daily_backlog(star: DataFrame, today: date) -> DataFrame:
    """Compute backlog metrics per category and day, up to ``today``.

    Reports open lines, orders and amount, overdue lines, and the age of the oldest open line.
    A line is open from its order date to the day before it ships; lines missing either date are
    excluded.
    """
    start, end = col("start"), col("end")
    close_date = when(
        isnotnull("ship_date"), least("ship_date", lit(today + timedelta(1)))
    )
    lines = apply_row_weights(star).withColumns(
        {"start": col("order_date"), "end": close_date}
    )
    backlog_lines = where_computed(
        lines, (start >= lit(EARLIEST_PLAUSIBLE_DAY)) & (start < end)
    )
    grouped = backlog_lines.groupBy("category", "order_number", start, end, "due_date")
    aggregates = F.sum(ROW_WEIGHT).alias("lines"), total("sales_amount").alias("amount")
    intervals = materialize(grouped.agg(*aggregates))
    overdue = intervals.filter(isnotnull("due_date")).withColumn(
        "start", greatest(start, date_add("due_date", 1))
    )
    orders = _trim_overlapping_intervals(
        intervals.filter(isnotnull("order_number")), "category", "order_number"
    )
    deltas = union_by_name(
        [
            _intervals_to_deltas(
                intervals, open_lines=col("lines"), open_amount=col("amount")
            ),
            _intervals_to_deltas(overdue, overdue_lines=col("lines")),
            _intervals_to_deltas(orders, open_orders=lit(1)),
            _intervals_to_deltas(
                _trim_overlapping_intervals(intervals, "category"),
                oldest=unix_date("ordered"),
            ),
        ]
    )

    metrics = [*_BACKLOG_METRICS, "oldest"]
    window = Window.partitionBy("category").orderBy("day")
    daily_deltas = deltas.groupBy("category", "day").agg(
        *(total(name).alias(name) for name in metrics)
    )
    running_totals = daily_deltas.withColumns(
        {name: F.sum(name).over(window) for name in metrics}
    )
    periods = running_totals.withColumn("until", date_sub(lead("day").over(window), 1))
    day_numbers = explode(sequence(unix_date("day"), unix_date("until")))
    snapshots = periods.filter(col("open_lines") > 0).withColumn(
        "day_number", day_numbers
    )
    return snapshots.select(
        "category",
        date_from_unix_date("day_number").alias("snapshot_date"),
        *_BACKLOG_METRICS,
        (col("day_number") - col("oldest")).cast("int").alias("oldest_days"),
    )


def _trim_overlapping_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
    """Trim overlaps in each group, assigning each day to the earliest interval that covers it."""
    longest = intervals.groupBy(*keys, col("start").alias("ordered")).agg(
        F.max("end").alias("end")
    )
    # Each window partition has one row per order date, so the date range bounds its size.
    window = Window.partitionBy(*keys).orderBy("ordered")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return longest.withColumn(
        "start", greatest("ordered", F.max("end").over(preceding_rows))
    )


def _intervals_to_deltas(intervals: DataFrame, **metrics: Column) -> DataFrame:
    """Emit two rows per non-empty interval: the metrics at its start, and negated at its end."""
    deltas = (
        struct(
            col(bound).alias("day"),
            *((sign * v).alias(name) for name, v in metrics.items()),
        )
        for bound, sign in (("start", 1), ("end", -1))
    )
    return intervals.filter(col("start") < col("end")).select(
        "category", inline(array(*deltas))
    )
