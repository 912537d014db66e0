"""Helpers for yyyymmdd integer dates and timestamps independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    dayofmonth,
    expr,
    hour,
    lit,
    make_timestamp_ntz,
    raise_error,
    trunc,
    when,
)

INVALID_DATE_MESSAGE = "not a calendar date: "


def has_eight_characters(column: str) -> Column:
    """Check if an integer has eight characters like yyyymmdd, including any minus sign."""
    number = col(column)
    return number.between(10_000_000, 99_999_999) | number.between(
        -9_999_999, -1_000_000
    )


def int_to_date(column: str, strict: bool = False) -> Column:
    """Convert a yyyymmdd integer to a date, returning null for any other length.

    An eight-character value that is not a valid date also returns null, or fails the job if
    ``strict``. Arithmetic is several times faster than casting to a string and parsing it.
    """
    year = f"{column} div 10000"
    month = f"{column} div 100 % 100"
    day = f"{column} % 100"
    parsed = expr(f"""
        CASE
            WHEN {year} < 1000 OR {year} > 9999 OR {month} < 1 OR {month} > 12 OR {day} < 1
                THEN NULL
            WHEN {day} <= 28 OR {day} <= day(last_day(make_date({year}, {month}, 1)))
                THEN make_date({year}, {month}, {day})
        END
    """)
    if not strict:
        return parsed
    error_message = concat(lit(INVALID_DATE_MESSAGE), col(column).cast("string"))
    return coalesce(
        parsed, when(has_eight_characters(column), raise_error(error_message))
    )


def is_invalid_date(column: str) -> Column:
    """Check if an integer has eight characters but is not a valid yyyymmdd date."""
    return int_to_date(column).isNull() & has_eight_characters(column)


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month number for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the start of its hour."""
    parts = (extract(timestamp) for extract in (F.year, F.month, dayofmonth, hour))
    return make_timestamp_ntz(*parts, lit(0), lit(0))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
