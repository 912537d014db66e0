"""Aggregates shared by the reports."""

from math import prod

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def joined_row_count(*match_counts: str) -> Column:
    """Return a row's fan-out after left joins, given its match count in each table."""
    return prod(greatest(name, lit(1)) for name in match_counts)


def percentile_of_histogram(
    value: str, cumulative_count: str, total_count: str, percent: int
) -> Column:
    """Return a group's exact percentile using the nearest-rank method.

    The input has one row per distinct value, with its inclusive cumulative row count.
    """
    return F.min(
        when(col(cumulative_count) * 100 >= col(total_count) * percent, col(value))
    )
