"""Reporting jobs on the star schema built from the raw tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.layers.gold import (
    build_dimensions,
    lookup_surrogate_keys,
    build_weighted_sales,
)
from starloom.plans.layers.silver import read_silver
from starloom.plans.reports import backlog, customers, products, sales
from starloom.schemas import CUSTOMERS, SALES
from starloom.sources.tables import TODAY, read_table


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate key sales metrics by year, country and category, with all subtotals."""
    return sales.cube(
        _read_weighted_sales(spark, data_dir, "country", "category", "customer_id")
    )


def sales_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales per category, with year-to-date totals and year-over-year growth."""
    return sales.monthly_trend(_read_weighted_sales(spark, data_dir, "category"))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per country and year."""
    return sales.best_sellers(
        _read_weighted_sales(spark, data_dir, "country", "product_number")
    )


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days to ship and late shipments per country and order month."""
    return sales.shipping_times(_read_weighted_sales(spark, data_dir, "country"))


def order_backlog(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Report the open and overdue order backlog per day and category."""
    return backlog.daily_backlog(
        _read_weighted_sales(spark, data_dir, "category"), today
    )


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's purchases and rank all customers by revenue."""
    silver = read_silver(spark, data_dir)
    dim_products, dim_customers = build_dimensions(silver, ["country"])
    fact = lookup_surrogate_keys(silver[SALES], dim_products, dim_customers)
    return customers.buying_summary(fact, dim_customers)


def product_margin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer count, revenue, margin and category share for each current product."""
    silver = read_silver(spark, data_dir)
    dim_products, dim_customers = build_dimensions(silver, ["category", "cost"])
    fact = lookup_surrogate_keys(silver[SALES], dim_products, dim_customers)
    return products.margins(fact, dim_products)


def cohort_retention(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report monthly customer retention, grouped into cohorts by first order month."""
    silver = read_silver(spark, data_dir, today)
    return customers.cohort_retention(silver[SALES], silver[CUSTOMERS], today)


def revenue_bridge(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Break down yearly revenue change by customer movement, such as new, returned or lost."""
    return customers.revenue_bridge(read_silver(spark, data_dir, today)[SALES], today)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products per year as A (first 80% of revenue), B (next 15%) or C (the rest)."""
    return products.compute_abc_classes(read_silver(spark, data_dir)[SALES])


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return products.find_frequent_pairs(read_table(spark, data_dir, SALES))


def _read_weighted_sales(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    silver = read_silver(spark, data_dir)
    return build_weighted_sales(silver[SALES], silver, attributes)
