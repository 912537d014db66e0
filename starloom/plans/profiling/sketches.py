"""Estimates for extracts too large to profile exactly. Only fixed-size sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
    year,
)

from starloom.functions.aggregates import joined_row_count
from starloom.functions.dates import truncate_to_month
from starloom.functions.predicates import any_missing
from starloom.operators.filtering import where_computed
from starloom.operators.joins import enrich
from starloom.operators.statistics import value_counts
from starloom.sources.scratch import materialize

# 2^14 HyperLogLog (HLL) buckets give a distinct count with a standard error of about 0.8%.
_DISTINCT_PRECISION = 14

# A KLL sketch of this size has a rank error of about 0.02%.
_QUANTILE_SKETCH_SIZE = 16_384


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""

    def summarize_column(name: str) -> Column:
        # Hash first so the sketch accepts any type and counts empty strings, which it would skip.
        value_hash = when(isnotnull(name), xxhash64(name))
        estimate = hll_sketch_estimate(hll_sketch_agg(value_hash, _DISTINCT_PRECISION))
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            least(estimate, count(name)).alias("approx_distinct"),
        )

    summary = df.agg(array(*map(summarize_column, df.columns)).alias("columns"))
    return summary.select(inline("columns"))


def estimate_quantiles(df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate the given percentiles of each integer column. Each estimate is an observed value."""
    sketch_exprs = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            kll_sketch_agg_bigint(name, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        for name in df.columns
    ]
    sketches = df.agg(array(*sketch_exprs).alias("columns")).select(inline("columns"))
    exploded_percentiles = posexplode(lit(list(percentiles))).alias(
        "place", "percent_point"
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([p / 100 for p in percentiles])
    )
    value = when(col("value_count") > 0, get(quantiles, "place")).alias("approx_value")
    return sketches.select("*", exploded_percentiles).select(
        "column_name", "percent_point", "value_count", value
    )


def find_frequent_values(df: DataFrame, share: float) -> DataFrame:
    """Find values, including null, that account for at least ``share`` of their column's rows.

    The first pass uses a fixed number of counters to find a small candidate set with no false
    negatives. The second pass counts only those candidates.
    """

    def build_value_struct(name: str, candidates: list) -> Column:
        is_candidate = col(name).isin(
            [value for value in candidates if value is not None]
        )
        return struct(
            lit(name).alias("column_name"),
            (isnull(name) | is_candidate).alias("candidate"),
            col(name).cast("string").alias("key_value"),
        )

    value_structs = map(
        build_value_struct, df.columns, df.freqItems(df.columns, share).first()
    )
    candidate_counts = (
        df.select(inline(array(*value_structs)))
        .filter("candidate")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("approx_rows"))
        .withColumn("total_rows", df.agg(count("*")).scalar())
    )
    return candidate_counts.filter(col("approx_rows") / col("total_rows") >= share)


def build_monthly_buyer_sketches(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Build a sales line count and mergeable HLL buyer sketch per product line and order month."""
    product_lines = value_counts(
        products, col("product_number").alias("sls_prd_key"), "product_line"
    )
    purchases = sales.select(
        "sls_prd_key", "sls_cust_id", truncate_to_month("sls_order_dt").alias("month")
    )
    valid_purchases = where_computed(purchases, ~any_missing("sls_cust_id", "month"))
    return (
        enrich(valid_purchases, (materialize(product_lines), "sls_prd_key"))
        .groupBy("product_line", "month")
        .agg(
            F.sum(joined_row_count("row_count")).alias("line_count"),
            hll_sketch_agg("sls_cust_id", _DISTINCT_PRECISION).alias("buyers"),
        )
    )


def estimate_buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers per product line by month, year and overall."""
    periods = array(
        date_format("month", "yyyy-MM"), year("month").cast("string"), lit("all")
    )
    return (
        sketches.withColumn("period_name", explode(periods))
        .groupBy("product_line", "period_name")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
        )
    )
