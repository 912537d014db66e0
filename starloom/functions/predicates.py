"""Row-level predicates for data quality checks. A null result does not count as a violation."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    least,
    lit,
    trim,
    try_multiply,
    when,
)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, using three-valued logic."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, using three-valued logic."""
    return reduce(operator.and_, conditions)


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def any_missing(*columns: str) -> Column:
    """Check if any of the columns is null."""
    return any_of(isnull(name) for name in columns)


def any_padded(*columns: str) -> Column:
    """Check if any of the columns has a leading or trailing space."""
    return any_of(
        col(name).startswith(" ") | col(name).endswith(" ") for name in columns
    )


def any_blank(*columns: str) -> Column:
    """Check if any of the columns is empty or contains only spaces."""
    return any_of(trim(name) == "" for name in columns)


def out_of_range(column: str, low: object = None, high: object = None) -> Column:
    """Check if a value is outside the inclusive bounds. One bound may be omitted."""
    below = [] if low is None else [col(column) < lit(low)]
    above = [] if high is None else [col(column) > lit(high)]
    return any_of(below + above)


def out_of_order(earlier_col: str, *later_cols: str) -> Column:
    """Check if ``earlier_col`` is greater than any of ``later_cols``."""
    return any_of(col(earlier_col) > col(name) for name in later_cols)


def has_inconsistent_measures(amount: str, quantity: str, price: str) -> Column:
    """Check if any measure is null or amount != quantity * price. Never returns null."""
    return ~holds(col(amount) == try_multiply(col(quantity).cast("bigint"), price))


def measures_unusable(amount: str, quantity: str, price: str) -> Column:
    """Check if the measures are inconsistent or any is non-positive. Never returns null."""
    return has_inconsistent_measures(amount, quantity, price) | (
        least(quantity, price) <= 0
    )


def concat_true_flags(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
