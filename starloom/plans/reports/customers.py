"""Customer purchase, retention and revenue bridge reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from starloom.functions.aggregates import total
from starloom.functions.dates import month_index, truncate_to_month
from starloom.functions.predicates import holds
from starloom.operators.filtering import where_computed
from starloom.operators.membership import filter_matched_groups
from starloom.operators.numbering import rank_descending
from starloom.plans.quality.silver_checks import implausible_day


def buying_summary(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize orders, products, revenue and active period per customer key, ranked by revenue."""
    purchases = fact.groupBy("customer_key").agg(
        count_distinct("order_number").alias("order_count"),
        count_distinct("product_key").alias("product_count"),
        F.sum("sales_amount").alias("sales_amount"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    summary = (
        customers.select("customer_key", "customer_id", "country")
        .join(purchases, "customer_key", "left")
        .fillna(0, ["order_count", "product_count", "sales_amount"])
    )
    return rank_descending(summary, "sales_amount", "sales_rank")


def cohort_retention(sales: DataFrame, customers: DataFrame, today: date) -> DataFrame:
    """Compute monthly retention of known customers, grouped into cohorts by first order month."""
    customer_months = (
        where_computed(sales, ~implausible_day("sls_order_dt", today))
        .select(
            col("sls_cust_id").alias("cst_id"),
            truncate_to_month("sls_order_dt").alias("month"),
        )
        .distinct()
    )
    active = filter_matched_groups(
        customer_months, "cst_id", customers.select("cst_id")
    )
    # With one row per customer and month, even a catch-all account cannot skew the window.
    with_cohort = active.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("cst_id"))
    )
    cohort_counts = with_cohort.groupBy(
        "cohort_month",
        (month_index("month") - month_index("cohort_month")).alias("months_since"),
    ).agg(count("*").alias("active_customers"))
    with_size = cohort_counts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return with_size.withColumn(
        "retention", col("active_customers") / col("cohort_size")
    )


def revenue_bridge(sales: DataFrame, today: date) -> DataFrame:
    """Break down each completed year's revenue change by customer movement.

    A customer is 'new' in the year of their first order, 'returned' after a year without orders,
    and 'lost' in such a year; otherwise their amount 'grew', 'shrank' or stayed 'steady'. A
    year's movements sum to its year-over-year revenue change, counting only lines with a
    customer id.
    """
    is_attributable = isnotnull("sls_cust_id") & ~implausible_day("sls_order_dt", today)
    yearly_sales = (
        where_computed(sales, is_attributable)
        .groupBy("sls_cust_id", F.year("sls_order_dt").alias("year"))
        .agg(total("sls_sales").alias("amount"))
    )
    # With one row per customer and year, even a catch-all account cannot skew the window.
    window = Window.partitionBy("sls_cust_id").orderBy("year")
    year = col("year")
    amount = col("amount")
    prior_amount = col("prior")
    with_history = yearly_sales.withColumns(
        {
            "is_first": lag(year).over(window).isNull(),
            "prior": when(lag(year).over(window) == year - 1, lag(amount).over(window)),
            "stays": holds(lead(year).over(window) == year + 1),
        }
    )
    movement_type = (
        when(col("is_first"), "new")
        .when(prior_amount.isNull(), "returned")
        .when(amount > prior_amount, "grew")
        .when(amount < prior_amount, "shrank")
        .otherwise("steady")
    )
    active = _movement_struct(
        year, movement_type, amount - coalesce(prior_amount, lit(0))
    )
    lost = when(~col("stays"), _movement_struct(year + 1, lit("lost"), -amount))
    return (
        with_history.select(inline(array(active, lost)))
        .filter(col("order_year") < today.year)
        .groupBy("order_year", "movement")
        .agg(count("*").alias("customer_count"), F.sum("change").alias("amount_change"))
    )


def _movement_struct(year: Column, movement_type: Column, change: Column) -> Column:
    return struct(
        year.alias("order_year"),
        movement_type.alias("movement"),
        change.alias("change"),
    )
