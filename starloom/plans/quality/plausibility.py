"""Cross-row plausibility checks for sales: order consistency, timelines and daily volume."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    explode,
    isnotnull,
    lit,
    sequence,
    when,
)

from starloom.functions.aggregates import total
from starloom.functions.predicates import holds, concat_true_flags, out_of_order
from starloom.operators.filtering import where_computed
from starloom.operators.joins import enrich
from starloom.operators.statistics import value_counts
from starloom.plans.quality.silver_checks import implausible_day
from starloom.schemas import SALES_KEY

# Daily volume is anomalous if it differs from the baseline by this factor and by this many standard
# deviations of a Poisson count. The second threshold prevents false positives on low-volume days.
_VOLUME_FACTOR = 2
_VOLUME_DEVIATIONS = 4


def find_inconsistent_orders(sales: DataFrame) -> DataFrame:
    """Return orders whose lines have conflicting customers or order dates, ignoring nulls."""
    orders = (
        sales.filter(isnotnull("sls_ord_num"))
        .groupBy("sls_ord_num")
        .agg(
            count("*").alias("line_count"),
            F.min("sls_cust_id").alias("lowest_cust_id"),
            F.max("sls_cust_id").alias("highest_cust_id"),
            F.min("sls_order_dt").alias("first_order_dt"),
            F.max("sls_order_dt").alias("last_order_dt"),
        )
    )
    conflicts = {
        "customer": out_of_order("highest_cust_id", "lowest_cust_id"),
        "order_date": out_of_order("last_order_dt", "first_order_dt"),
    }
    return orders.withColumn("conflicts", concat_true_flags(conflicts)).filter(
        col("conflicts") != ""
    )


def find_premature_sales(
    sales: DataFrame, products: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Return lines ordered before their product's first version or their customer's first record.

    Uses raw customers because silver keeps only the latest record for each customer.
    """
    product_starts = products.groupBy(col("prd_key").alias("sls_prd_key")).agg(
        F.min("prd_start_dt").alias("product_since")
    )
    customer_starts = raw_customers.groupBy(col("cst_id").alias("sls_cust_id")).agg(
        F.min("cst_create_date").alias("customer_since")
    )
    lines = sales.select(*SALES_KEY, "sls_cust_id", "sls_order_dt")
    flagged = enrich(
        lines, (product_starts, "sls_prd_key"), (customer_starts, "sls_cust_id")
    ).withColumns(
        {
            "before_product": holds(out_of_order("product_since", "sls_order_dt")),
            "before_customer": holds(out_of_order("customer_since", "sls_order_dt")),
        }
    )
    return flagged.filter("before_product OR before_customer")


def check_daily_volumes(
    sales: DataFrame, today: date, lookback_weeks: int = 4, min_samples: int = 3
) -> DataFrame:
    """Compare lines per order date with the same-weekday mean of the previous ``lookback_weeks``.

    A missing or duplicated extract passes row-level checks but shows up here as 'low' or 'high'.
    The baseline uses only earlier days with lines and a plausible date. With fewer than
    ``min_samples`` of them, a day has no baseline or verdict, and is returned only if it has lines.
    """
    daily_counts = value_counts(sales, "sls_order_dt")
    # Explode each day into one row for itself and one for each later day whose baseline uses it.
    exploded = where_computed(
        daily_counts, ~implausible_day("sls_order_dt", today)
    ).withColumn("weeks_on", explode(sequence(lit(0), lit(lookback_weeks))))
    week_offset = col("weeks_on")
    row_count = col("row_count")
    prior_count = when(week_offset > 0, row_count)
    volumes = exploded.groupBy(
        date_add("sls_order_dt", 7 * week_offset).alias("order_date")
    ).agg(
        total(when(week_offset == 0, row_count)).alias("line_count"),
        when(count(prior_count) >= min_samples, avg(prior_count)).alias("usual_lines"),
    )
    status = _classify_volume(col("line_count"), col("usual_lines"))
    reportable = volumes.filter((col("line_count") > 0) | isnotnull("usual_lines"))
    return reportable.filter(col("order_date") <= lit(today)).withColumn(
        "verdict", status
    )


def _classify_volume(line_count: Column, baseline: Column) -> Column:
    within_tolerance = (line_count - baseline) ** 2 <= _VOLUME_DEVIATIONS**2 * baseline
    return (
        when(within_tolerance, "normal")
        .when(line_count * _VOLUME_FACTOR <= baseline, "low")
        .when(line_count >= baseline * _VOLUME_FACTOR, "high")
        .when(baseline.isNotNull(), "normal")
    )
