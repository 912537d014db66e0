"""Ordering helpers with explicit null ordering.

A ``Preference`` is a list of ranking keys, compared left to right, with the smallest ranked first.
Unlike a sort order it can be used in an aggregate, allowing partial aggregation before the shuffle.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, isnull, struct, unix_date

from starloom.functions.dates import timestamp_ntz_literal

Preference = list[Column]


def ascending(*columns: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the columns."""
    return [asc_nulls_last(name) for name in columns]


def prefer_smallest(*columns: str) -> Preference:
    """Rank by each column in ascending order, with nulls last."""
    return [key for name in columns for key in (isnull(name), col(name))]


def prefer_latest_date(column: str, null_wins: bool = False) -> Preference:
    """Rank by date descending, with nulls first if ``null_wins`` and last otherwise."""
    return [isnull(column) != null_wins, -unix_date(column)]


def prefer_latest_time(column: str) -> Preference:
    """Rank by timestamp descending, with nulls last."""
    return [isnull(column), timestamp_ntz_literal(datetime(1970, 1, 1)) - col(column)]


def most_preferred(columns: Sequence[str], preference: Preference) -> Column:
    """Aggregate to a struct containing the top-ranked row's ``columns`` as named fields.

    Ties are broken by those columns, left to right, ascending with nulls last, so the result is
    deterministic regardless of row order.
    """
    fields = [key.alias(f"_rank_{index}") for index, key in enumerate(preference)]
    for name in columns:
        fields += [isnull(name).alias(f"_lacks_{name}"), name]
    return F.min(struct(*fields))
