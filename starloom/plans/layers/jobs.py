"""Jobs that load, clean and publish the layers from the tables in ``data_dir``.

Jobs that write tables use the warehouse at ``output_dir``, or scratch space if it is not set.
"""

from contextlib import suppress
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starloom.concurrency import run_concurrently
from starloom.errors import SimulatedFailureError
from starloom.operators.stacking import union_by_name, union_with_labels
from starloom.operators.statistics import describe_columns, describe_tables
from starloom.plans.layers import bronze, gold, silver
from starloom.plans.layers.build import try_refresh_silver, build_warehouse
from starloom.plans.quality.gold_checks import check_gold, count_links
from starloom.schemas import (
    BRONZE,
    CATEGORIES,
    CUSTOMERS,
    DELIVERIES,
    DEMOGRAPHICS,
    EXTRACTS,
    FACT_SALES,
    GOLD,
    LOADED_AT,
    LOCATIONS,
    PRODUCTS,
    RECEIVED_AT,
    SALES,
    SILVER,
)
from starloom.sources.csv_files import write_csv
from starloom.sources.scratch import new_scratch_folder
from starloom.sources.tables import LOAD_TIME, TODAY, read_bronze, read_table
from starloom.sources.warehouse import Warehouse


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
    run_checks: bool = False,
) -> DataFrame:
    """Rebuild the warehouse from the CSV records and read the star schema through its views."""
    warehouse = Warehouse(spark, output_dir)
    build_warehouse(
        warehouse, read_table(spark, data_dir, EXTRACTS), load_time, run_checks
    )
    return gold.read_published_sales(warehouse)


def warehouse_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Simulate a failure during the silver refresh, resume the build, and count rows per table."""

    def fail_on_sales(table: str) -> None:
        if table == SALES:
            raise SimulatedFailureError

    records = read_table(spark, data_dir, EXTRACTS)
    interrupted = Warehouse(spark, output_dir)
    with suppress(SimulatedFailureError):
        build_warehouse(interrupted, records, load_time, before_table=fail_on_sales)
    resumed = Warehouse(spark, interrupted.root, interrupted.prefix)
    build_warehouse(resumed, records, load_time, resume=True)

    counts = {}
    for layer, schemas in {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}.items():
        release = resumed.layers[layer].current()
        tables = {
            name: release.read(name).select(*columns)
            for name, columns in schemas.items()
        }
        counts[layer] = describe_tables(tables)
    return union_with_labels("layer", counts).select(
        "layer", col("table_name").alias("object_name"), "row_count", "distinct_rows"
    )


def bronze_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV records into bronze, all or nothing per file, and return the load report."""
    layer = Warehouse(spark, output_dir).bronze
    return bronze.load_bronze(layer, read_table(spark, data_dir, EXTRACTS))


def bronze_load_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the CSV records that violate their schema, with a reason for the sender."""
    rejects = bronze.get_rejected_records(read_table(spark, data_dir, EXTRACTS))
    return Warehouse(spark, output_dir).audit.replace(bronze.REJECTED_RECORDS, rejects)


def bronze_load_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload only the bronze sales table, with each row's source file and line number."""
    return _load_bronze_table(SALES, spark, data_dir, output_dir)


def bronze_load_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload only the bronze customer table, with each row's source file and line number."""
    return _load_bronze_table(CUSTOMERS, spark, data_dir, output_dir)


def bronze_reload_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the raw tables: export them as CSV, load them twice, and profile every column."""
    export_dir = new_scratch_folder(spark, "export")
    paths = {table: f"{export_dir}/{table}" for table in BRONZE}
    raw = read_bronze(spark, data_dir)
    run_concurrently(
        spark, [partial(write_csv, raw[table], paths[table]) for table in BRONZE]
    )
    layer = Warehouse(spark, output_dir).bronze
    for _ in range(2):
        bronze.reload_from_files(layer, paths)
    return describe_columns(bronze.read_stored_bronze(layer.current())).select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        "text_length",
    )


def silver_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Rebuild all six silver tables atomically and return statistics for the stored tables."""
    warehouse = Warehouse(spark, output_dir)
    raw = read_bronze(spark, data_dir)
    warehouse.declare("silver")
    published = try_refresh_silver(warehouse, raw, load_time)
    release = warehouse.silver.current()
    silver_stats = describe_tables(
        {table: release.read(table) for table in SILVER},
        F.max(LOADED_AT).alias(LOADED_AT),
    )
    bronze_counts = {
        table: df.agg(count("*").alias("bronze_rows")) for table, df in raw.items()
    }
    return silver_stats.join(
        union_with_labels("table_name", bronze_counts), "table_name"
    ).select(
        "table_name",
        lit(_publish_status(published)).alias("status"),
        "bronze_rows",
        col("row_count").alias("silver_rows"),
        "distinct_rows",
        "null_cells",
        LOADED_AT,
    )


def silver_refresh_rollback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Refresh silver, rerun a day later with the deliveries added, and report the final state."""
    warehouse = Warehouse(spark, output_dir)
    raw = dict(read_bronze(spark, data_dir))
    warehouse.declare("silver")
    try_refresh_silver(warehouse, raw, load_time)
    for table, delivery_table in DELIVERIES.items():
        raw[table] = union_by_name(
            [raw[table], read_table(spark, data_dir, delivery_table).drop(RECEIVED_AT)]
        )
    published = try_refresh_silver(warehouse, raw, load_time + timedelta(days=1))
    release = warehouse.silver.current()
    metrics = [
        lit(_publish_status(published)).alias("second_run"),
        count("*").alias("silver_rows"),
        F.max(LOADED_AT).alias(LOADED_AT),
    ]
    return union_with_labels(
        "table_name", {t: release.read(t).agg(*metrics) for t in SILVER}
    )


def silver_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Write the latest record for each customer, with trimmed names and codes mapped to labels."""
    return _refresh_silver_table(CUSTOMERS, spark, data_dir, output_dir, load_time)


def silver_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Write the product versions with split keys and contiguous validity ranges."""
    return _refresh_silver_table(PRODUCTS, spark, data_dir, output_dir, load_time)


def silver_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
    strict: bool = False,
) -> DataFrame:
    """Write the sales lines with parsed dates and repaired measures.

    An invalid date becomes null or, if ``strict``, fails the job and keeps the existing table.
    """
    return _refresh_silver_table(SALES, spark, data_dir, output_dir, load_time, strict)


def silver_demographics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Write ERP demographics with CRM-style ids, standard genders and future birthdates nulled."""
    return _refresh_silver_table(DEMOGRAPHICS, spark, data_dir, output_dir, load_time)


def silver_locations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Write ERP locations with CRM-style ids and known country codes mapped to names."""
    return _refresh_silver_table(LOCATIONS, spark, data_dir, output_dir, load_time)


def silver_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Write the product categories unchanged, adding the load timestamp."""
    return _refresh_silver_table(CATEGORIES, spark, data_dir, output_dir, load_time)


def gold_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Refresh silver, publish and check the star schema, and count unmatched rows."""
    warehouse = Warehouse(spark, output_dir)
    silver.refresh_silver(
        warehouse.silver, read_bronze(spark, data_dir), load_time, strict=False
    )
    gold.publish_gold(warehouse)
    check_gold(warehouse)
    return count_links(warehouse)


def dim_customers(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Build the customer dimension: CRM records enriched from the ERP, with consecutive keys."""
    return gold.build_customer_dimension(silver.read_silver(spark, data_dir, today))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: current versions with their categories and consecutive keys."""
    return gold.build_product_dimension(silver.read_silver(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Build the sales fact: cleaned lines with surrogate keys in place of business keys."""
    return gold.build_wide_sales(
        silver.read_silver(spark, data_dir, today), list(GOLD[FACT_SALES])
    )


def sales_star(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return every fact row with all its product and customer attributes, for reporting tools."""
    return gold.build_wide_sales(silver.read_silver(spark, data_dir, today))


def _load_bronze_table(
    table: str, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    layer = Warehouse(spark, output_dir).bronze
    bronze.load_bronze(layer, read_table(spark, data_dir, EXTRACTS), [table])
    return layer.read(table)


def _refresh_silver_table(
    table: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    load_time: datetime,
    strict: bool = False,
) -> DataFrame:
    layer = Warehouse(spark, output_dir).silver
    raw = read_bronze(spark, data_dir)
    return silver.refresh_silver(layer, raw, load_time, [table], strict).read(table)


def _publish_status(published: bool) -> str:
    return "published" if published else "failed"
