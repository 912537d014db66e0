"""Audits of how cleaning and modelling changed the data, and of anomalies they cannot detect."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from starloom.functions.aggregates import percentile_of_histogram, total
from starloom.functions.dates import truncate_to_month
from starloom.operators.joins import lookup
from starloom.operators.numbering import running_total
from starloom.operators.stacking import union_by_name, union_with_labels
from starloom.operators.statistics import value_counts
from starloom.plans.layers.gold import ROW_WEIGHT, IS_LINKED, build_weighted_sales
from starloom.plans.layers.silver import (
    cleaning_rules,
    sales_rules,
    prepare_source_rows,
)
from starloom.schemas import BRONZE, SALES_DATES, Tables
from starloom.sources.scratch import materialize


def reconcile_layers(raw_sales: DataFrame, silver: Tables) -> DataFrame:
    """Reconcile monthly sales row counts and amounts across bronze, silver and gold in one pass."""
    cleaned = raw_sales.withColumns({"raw_amount": col("sls_sales"), **sales_rules()})
    lines = build_weighted_sales(cleaned, silver, attributes=())
    fact_amount = col("sales_amount") * col(ROW_WEIGHT)
    return lines.groupBy(truncate_to_month("order_date").alias("order_month")).agg(
        count("*").alias("bronze_rows"),
        total("raw_amount").alias("bronze_amount"),
        total("sales_amount").alias("silver_amount"),
        total(ROW_WEIGHT).alias("gold_rows"),
        total(fact_amount).alias("gold_amount"),
        total(when(~col(IS_LINKED), fact_amount)).alias("unlinked_amount"),
    )


def cleansing_impact(bronze: Tables, today: date) -> DataFrame:
    """Count the values per raw column that cleaning fills, nulls out, rewrites or leaves unchanged.

    The cleaning rules are evaluated on the raw rows, which avoids joining bronze to silver.
    """

    def count_effects(table: str) -> DataFrame:
        raw = bronze[table]
        rules = cleaning_rules(table, today)
        rule_cols = [name for name in raw.columns if name in rules]
        classified = prepare_source_rows(table, raw).select(
            *(_classify_cleaning_effect(n, rules[n]).alias(n) for n in rule_cols)
        )
        # A zero-count placeholder row ensures every column is reported, even for an empty table.
        placeholder = raw.sparkSession.range(1, numPartitions=1).selectExpr(
            *(f"string(NULL) AS {name}" for name in raw.columns), "0 AS row_count"
        )
        combinations = union_by_name(
            [value_counts(classified, *rule_cols), placeholder]
        )
        return combinations.unpivot("row_count", raw.columns, "column_name", "effect")

    effect_counts = union_with_labels(
        "table_name", {table: count_effects(table) for table in BRONZE}
    )
    effect = coalesce("effect", lit("unchanged"))
    row_count = col("row_count")
    effect_names = ["filled", "blanked", "rewritten", "unchanged"]
    return effect_counts.groupBy("table_name", "column_name").agg(
        total(row_count).alias("rows_compared"),
        *(total(when(effect == name, row_count)).alias(name) for name in effect_names),
    )


def price_outliers(sales: DataFrame, factor: int = 5) -> DataFrame:
    """Find cleaned sales lines priced over ``factor`` times above or below their product's median.

    The exact median is computed from a per-product price histogram, which avoids sorting or
    shuffling the sales lines.
    """
    key_cols = ["sls_prd_key"]
    price = col("sls_price")
    priced_sales = sales.filter(isnotnull("sls_prd_key") & (price > 0))
    histogram = materialize(value_counts(priced_sales, *key_cols, "sls_price"))
    cumulative = running_total(
        histogram, key_cols, [price], col("row_count"), "through"
    )
    totals = histogram.groupBy(*key_cols).agg(F.sum("row_count").alias("lines"))
    median_expr = percentile_of_histogram("sls_price", "through", "lines", 50).alias(
        "median_price"
    )
    medians = materialize(
        lookup(cumulative, totals, key_cols).groupBy(*key_cols).agg(median_expr)
    )

    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    lines = priced_sales.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_price"
    )
    flagged = lookup(lines, medians, key_cols, "inner").withColumn(
        "direction", direction
    )
    return flagged.filter(isnotnull("direction"))


def _classify_cleaning_effect(name: str, cleaned: Column) -> Column:
    """Classify how cleaning changes a raw value, or return null if it is unchanged."""
    raw = col(name)
    # Parsing a yyyymmdd sales date changes only its type, so it does not count as a rewrite.
    if name in SALES_DATES:
        return when(raw.isNotNull() & cleaned.isNull(), "blanked")
    effect = (
        when(raw.isNull(), "filled")
        .when(cleaned.isNull(), "blanked")
        .otherwise("rewritten")
    )
    return when(~raw.eqNullSafe(cleaned), effect)
