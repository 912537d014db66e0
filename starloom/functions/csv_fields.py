"""Validate and parse CSV fields using built-in expressions.

Spark's CSV reader does not report why a record is malformed, and by default it reads an empty
quoted field as null. Here fields are comma-delimited, quoted fields may contain commas and line
breaks, quotes inside them are escaped by doubling, and only an unquoted empty field is null.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_min,
    concat,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    when,
    zip_with,
)

# Rejection reasons in priority order. When several apply, the first is reported.
PARSE_ERRORS = ["open_quote", "field_count", "bad_integer", "bad_date", "too_long"]

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_AND_COMMA = r'((?:[^,"]++|"[^"]*+")*+),'
_QUOTED_SECTION = r'"((?:[^"]++|"")*+)"'
_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_DATE = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"

# Common formats for each type. Any match is valid without further range checks.
_FAST_PATH_PATTERNS = {
    "int": "-?[0-9]{1,9}+",
    "bigint": "-?[0-9]{1,18}+",
    "date": "[1-9][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])",
}


def has_unbalanced_quotes(text: Column) -> Column:
    """Check if a string contains an odd number of double quotes."""
    quote_count = octet_length(text) - octet_length(_remove_quotes(text))
    return text.contains('"') & (quote_count % 2 == 1)


def split_fields(record: Column) -> Column:
    """Split a record with balanced quotes into fields, keeping quotes but not a trailing CR."""
    terminated = concat(strip_trailing_cr(record), lit(","))
    return regexp_extract_all(terminated, lit(_FIELD_AND_COMMA), 1)


def strip_trailing_cr(record: Column) -> Column:
    """Remove a single trailing carriage return, if present."""
    stripped = substring(record.cast("binary"), 1, octet_length(record) - 1).cast(
        "string"
    )
    return when(record.endswith("\r"), stripped).otherwise(record)


def parse_field(field: Column, dtype: str) -> Column:
    """Parse a valid field as the given data type."""
    value = (
        _unquote(field) if dtype == "string" else _remove_quotes(field).try_cast(dtype)
    )
    return when(field != "", value)


def build_fast_path_pattern(dtypes: Iterable[str], max_text_length: int) -> str:
    """Build a regex that matches most valid records and no invalid ones.

    Matching it is much faster than full validation.
    """
    text_pattern = f'"[^"]{{0,{max_text_length}}}+"|[^,"]{{1,{max_text_length}}}+'
    return (
        r"\A"
        + ",".join(
            f"(?:{_FAST_PATH_PATTERNS.get(dtype, text_pattern)})?+" for dtype in dtypes
        )
        + r"\r?\z"
    )


def detect_parse_error(record: Column, dtypes: Column, max_text_length: int) -> Column:
    """Return the first applicable ``PARSE_ERRORS`` entry, or null; ``dtypes`` lists field types."""

    def detect_field_error(field: Column, dtype: Column) -> Column:
        text = _unquote(field)

        def check_parsable(pattern: str, target_type: str, error: str) -> Column:
            is_parsable = text.rlike(pattern) & text.try_cast(target_type).isNotNull()
            return when(~is_parsable, PARSE_ERRORS.index(error))

        return (
            when(field.isNull() | dtype.isNull(), PARSE_ERRORS.index("field_count"))
            .when(field == "", None)
            .when(dtype == "int", check_parsable(_INTEGER, "int", "bad_integer"))
            .when(dtype == "bigint", check_parsable(_INTEGER, "bigint", "bad_integer"))
            .when(dtype == "date", check_parsable(_DATE, "date", "bad_date"))
            .when(length(text) > max_text_length, PARSE_ERRORS.index("too_long"))
        )

    # zip_with pads the shorter array with nulls, which reveals a field count mismatch.
    field_error_index = array_min(
        zip_with(split_fields(record), dtypes, detect_field_error)
    )
    error_index = when(
        has_unbalanced_quotes(record), PARSE_ERRORS.index("open_quote")
    ).otherwise(field_error_index)
    return get(lit(PARSE_ERRORS), error_index)


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_replace(field, _QUOTED_SECTION, "$1"), lit('""'), lit('"')
    )
    return when(field.contains('""'), unescaped).otherwise(_remove_quotes(field))


def _remove_quotes(text: Column) -> Column:
    return replace(text, lit('"'))
