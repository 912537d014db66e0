"""Jobs that profile the raw tables in ``data_dir``.

Jobs that write tables use the warehouse at ``output_dir``, or scratch space if it is not set.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.stacking import union_with_labels
from starloom.operators.statistics import describe_columns
from starloom.plans.layers.gold import product_attributes
from starloom.plans.layers.silver import read_silver
from starloom.plans.profiling import patterns, profiles, sketches
from starloom.schemas import DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES, SALES_MEASURES
from starloom.sources.tables import TODAY, read_bronze, read_deliveries, read_table
from starloom.sources.warehouse import Warehouse

BUYER_SKETCHES = "monthly_buyer_sketches"


def bronze_profile_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
    product_keys: DataFrame | None = None,
    bounds: profiles.DateBounds | None = None,
) -> DataFrame:
    """Run the eleven standard profiles, write their results and return a row count for each."""
    audit = Warehouse(spark, output_dir).audit
    return profiles.profile_bronze(
        audit, read_bronze(spark, data_dir), today, product_keys, bounds
    )


def customer_dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw customer record's rank within its id and its deduplication outcome."""
    return profiles.customer_versions(read_bronze(spark, data_dir))


def profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate raw customer and product ids, and whether their rows conflict."""
    return profiles.repeated_ids(read_bronze(spark, data_dir))


def profile_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw names, order numbers and categories with leading or trailing spaces."""
    return profiles.padded_values(read_bronze(spark, data_dir))


def profile_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of the raw code columns with their standardized labels."""
    return profiles.code_spellings(read_bronze(spark, data_dir), TODAY)


def profile_products(
    spark: SparkSession, data_dir: str, product_keys: DataFrame | None = None
) -> DataFrame:
    """Return raw products with flags for invalid costs and dates, and the recomputed end date."""
    return profiles.product_versions(read_bronze(spark, data_dir), product_keys)


def profile_product_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw products that were never sold or whose category is unknown."""
    return profiles.unlinked_products(read_bronze(spark, data_dir))


def profile_unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales and ERP foreign keys with no parent in silver, flagging definite orphans."""
    return profiles.unmatched_keys(read_bronze(spark, data_dir), TODAY)


def profile_unmatched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full raw sales lines whose product or customer is definitely not in silver."""
    return profiles.find_orphan_rows(read_bronze(spark, data_dir), TODAY, [SALES])


def profile_unmatched_erp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full raw ERP rows whose normalized id definitely matches no silver customer number."""
    return profiles.find_orphan_rows(
        read_bronze(spark, data_dir), TODAY, [DEMOGRAPHICS, LOCATIONS]
    )


def profile_order_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full raw sales lines whose order number is missing or padded."""
    return read_table(spark, data_dir, SALES).filter(profiles.is_invalid_order_number())


def profile_order_dates(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    bounds: profiles.DateBounds | None = None,
) -> DataFrame:
    """Find raw order dates that are nonpositive, malformed, out of range or after ship/due date."""
    bounds = bounds or profiles.default_date_bounds(today)
    return profiles.suspect_order_dates(read_bronze(spark, data_dir), bounds)


def profile_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent combinations of raw amount, quantity and price."""
    return profiles.inconsistent_measures(read_bronze(spark, data_dir))


def profile_measure_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the raw and repaired amount and price for each line with an invalid amount."""
    return profiles.repair_preview(read_bronze(spark, data_dir))


def profile_birthdates(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report the range of raw birth dates and any future dates."""
    return profiles.birthdate_extremes(read_bronze(spark, data_dir), today)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing count, distinct count, range and mode of every raw column."""
    return describe_columns(read_bronze(spark, data_dir)).drop("text_length")


def profile_key_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each format pattern in the raw string keys."""
    return patterns.count_patterns(read_bronze(spark, data_dir), patterns.TEXT_KEYS)


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each delivered column's pattern drift from the extract before a merge."""
    return patterns.compute_pattern_drift(
        read_bronze(spark, data_dir), read_deliveries(spark, data_dir)
    )


def delivery_profile(
    spark: SparkSession,
    data_dir: str,
    product_keys: DataFrame | None = None,
    bounds: profiles.DateBounds = (20240501, 20241231),
) -> DataFrame:
    """Report a delivery's product validity periods and out-of-range order dates before a merge."""
    delivered = read_deliveries(spark, data_dir)
    keys = (
        delivered[PRODUCTS].select("prd_key") if product_keys is None else product_keys
    )
    return profiles.profile_delivery(
        read_bronze(spark, data_dir), delivered, keys, TODAY, bounds
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality to cheaply distinguish keys from code columns."""
    bronze = read_bronze(spark, data_dir)
    estimates = {
        table: sketches.estimate_cardinalities(df) for table, df in bronze.items()
    }
    return union_with_labels("table_name", estimates)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of amount, quantity and price before and after repair."""
    layers = {
        "bronze": read_bronze(spark, data_dir),
        "silver": read_silver(spark, data_dir),
    }
    estimates = {
        layer: sketches.estimate_quantiles(
            tables[SALES].select(*SALES_MEASURES), [1, 25, 50, 75, 95, 99]
        )
        for layer, tables in layers.items()
    }
    return union_with_labels("layer", estimates)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, products and orders that account for at least 1% of the raw sales lines."""
    keys = read_table(spark, data_dir, SALES).select(
        "sls_cust_id", "sls_prd_key", "sls_ord_num"
    )
    return sketches.find_frequent_values(keys, share=0.01)


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly buyer sketches per product line and merge them to estimate longer periods."""
    silver = read_silver(spark, data_dir)
    monthly = sketches.build_monthly_buyer_sketches(
        silver[SALES], product_attributes(silver)
    )
    stored = Warehouse(spark, output_dir).marts.replace(BUYER_SKETCHES, monthly)
    return sketches.estimate_buyers_per_period(stored)
