"""Format patterns of raw values, and pattern drift between the extract and later deliveries.

A value's *pattern* masks its digits as 9, uppercase letters as A and lowercase letters as a.
Patterns reveal the prefixes, separators and padding that prevent join keys from matching.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, mask, try_divide, when

from starloom.functions.aggregates import total
from starloom.operators.joins import lookup
from starloom.operators.stacking import union_with_labels
from starloom.operators.statistics import value_counts
from starloom.schemas import (
    BRONZE,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_KEY,
    Tables,
)
from starloom.sources.scratch import materialize

# String columns used as business keys or foreign keys.
TEXT_KEYS = {
    CUSTOMERS: ["cst_key"],
    PRODUCTS: ["prd_key"],
    SALES: SALES_KEY,
    DEMOGRAPHICS: ["cid"],
    LOCATIONS: ["cid"],
    CATEGORIES: ["id"],
}

_COLUMN_KEY = ["table_name", "column_name"]


def mask_to_pattern(value: Column) -> Column:
    """Cast a value to string and mask its digits and letters, preserving other characters."""
    return mask(value.cast("string"), lit("A"), lit("a"), lit("9"))


def count_patterns(tables: Tables, columns: Mapping[str, Collection[str]]) -> DataFrame:
    """Return the ``row_count`` of every pattern in the given columns of each table."""

    def unpivot_patterns(table: str) -> DataFrame:
        names = list(columns[table])
        # Most rows share the same patterns, so aggregate before unpivoting.
        row_patterns = value_counts(
            tables[table], *(mask_to_pattern(col(n)).alias(n) for n in names)
        )
        return row_patterns.unpivot("row_count", names, "column_name", "pattern")

    counts = union_with_labels(
        "table_name", {table: unpivot_patterns(table) for table in columns}
    )
    return counts.groupBy(*_COLUMN_KEY, "pattern").agg(
        F.sum("row_count").alias("row_count")
    )


def compute_pattern_drift(extracted: Tables, delivered: Tables) -> DataFrame:
    """Compare each delivered column's pattern distribution with that of the extract.

    ``novel_rows`` counts rows whose pattern is absent from the extract. ``distance`` is the total
    variation distance (0 to 1): the fraction of delivered rows that must change pattern for the
    distributions to match. It is null if either side is empty. Null counts as a pattern.
    """
    sides = {"extracted": extracted, "delivered": delivered}
    columns = {table: BRONZE[table] for table in delivered}
    counts_by_side = {
        side: count_patterns(tables, columns) for side, tables in sides.items()
    }
    counts = materialize(
        union_with_labels("side", counts_by_side)
        .groupBy(*_COLUMN_KEY, "pattern")
        .agg(*(total(when(col("side") == s, col("row_count"))).alias(s) for s in sides))
    )
    totals = counts.groupBy(*_COLUMN_KEY).agg(
        *(F.sum(side).alias(f"{side}_rows") for side in sides)
    )
    extracted_share, delivered_share = (
        try_divide(side, f"{side}_rows") for side in sides
    )
    return (
        lookup(counts, totals, _COLUMN_KEY)
        .groupBy(*totals.columns)
        .agg(
            total(when(col("extracted") == 0, col("delivered"))).alias("novel_rows"),
            (F.sum(F.abs(delivered_share - extracted_share)) / 2).alias("distance"),
        )
    )
