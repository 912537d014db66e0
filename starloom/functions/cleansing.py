"""Cleansing rules that standardize values, normalize keys and repair measures."""

from collections.abc import Mapping, Sequence
from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    create_map,
    lit,
    replace,
    substr,
    translate,
    trim,
    try_element_at,
    when,
)

UNKNOWN = "n/a"

AliasMap = Mapping[str, Sequence[str]]


def trim_text(text: Column) -> Column:
    """Trim leading and trailing spaces, preserving tabs, line breaks and non-breaking spaces."""
    return trim(text)


def upper_ascii(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def decode(code: Column, labels: AliasMap, default: str = UNKNOWN) -> Column:
    """Map ``code`` to its label, ignoring case and padding. Aliases must be uppercase."""
    return coalesce(_lookup_label(upper_ascii(trim(code)), labels), lit(default))


def canonicalize(text: Column, aliases: AliasMap, blank_label: str = UNKNOWN) -> Column:
    """Replace known aliases (case-sensitive, ignoring padding), leaving other text unchanged."""
    trimmed = coalesce(trim(text), lit(""))
    return coalesce(_lookup_label(trimmed, {**aliases, blank_label: [""]}), text)


def key_segment(key: Column, start: int, length: int | None = None) -> Column:
    """Extract part of a composite key from 1-based ``start``, to the end if no length is given."""
    return substr(key, lit(start), None if length is None else lit(length))


def replace_delimiter(key: Column, old: str, new: str) -> Column:
    """Replace every occurrence of a delimiter, or remove it if ``new`` is empty."""
    return replace(key, lit(old), lit(new))


def strip_prefix(key: Column, prefix: str) -> Column:
    """Remove one leading ``prefix`` (case-sensitive)."""
    return when(key.startswith(prefix), key_segment(key, len(prefix) + 1)).otherwise(
        key
    )


def fill_missing(value: Column, replacement: int | str) -> Column:
    """Replace nulls, leaving all other values unchanged."""
    return coalesce(value, lit(replacement))


def null_if_future(date_col: Column, today: date) -> Column:
    """Replace dates after ``today`` with null."""
    return when(date_col <= lit(today), date_col)


def coalesce_sources(master: Column, fallback: Column) -> Column:
    """Return the master system's label if known, otherwise the fallback, otherwise ``UNKNOWN``."""
    return coalesce(when(master != UNKNOWN, master), fallback, lit(UNKNOWN))


def amount_needs_repair(amount: Column, quantity: Column, price: Column) -> Column:
    """Check if an amount is null, non-positive, or inconsistent with a known quantity and price."""
    is_consistent = coalesce(amount == _line_amount(quantity, price), lit(True))
    return ~coalesce((amount > 0) & is_consistent, lit(False))


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Return quantity * abs(price); if either is null, use the source amount when positive."""
    return coalesce(
        _line_amount(quantity, price), when(amount > 0, amount.cast("bigint"))
    )


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return the price if positive, otherwise source amount / quantity, truncated toward zero."""
    unit_price = call_function("div", amount.cast("bigint"), quantity)
    return when(price > 0, price.cast("bigint")).when(quantity != 0, unit_price)


def _line_amount(quantity: Column, price: Column) -> Column:
    return quantity * F.abs(price.cast("bigint"))


def _lookup_label(key: Column, labels: AliasMap) -> Column:
    pairs = [(alias, label) for label, aliases in labels.items() for alias in aliases]
    return try_element_at(create_map(*(lit(x) for pair in pairs for x in pair)), key)
