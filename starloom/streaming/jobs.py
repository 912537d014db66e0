"""Jobs that replay the tables in ``data_dir`` through the streaming loads.

Each job splits its input into three batches, stops after the first and resumes for the rest. It
first resets its tables in the warehouse at ``output_dir``, or uses scratch space if none is given.
``starloom stream`` runs the same loads on files as they arrive.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from starloom.operators.stacking import union_by_name, union_with_labels
from starloom.plans.incremental.merges import quarantine_of
from starloom.plans.layers.bronze import REJECTED_RECORDS
from starloom.plans.layers.gold import store_dimensions
from starloom.plans.layers.silver import read_silver
from starloom.schemas import (
    BRONZE,
    CLEANED,
    CUSTOMERS,
    DELIVERIES,
    EXTRACTS,
    FACT_SALES,
    SALES,
)
from starloom.sources.deliveries import split_by_arrival_time, split_by_file
from starloom.sources.layer import Layer
from starloom.sources.tables import LOAD_TIME, read_table
from starloom.sources.warehouse import Warehouse
from starloom.streaming import loads
from starloom.streaming.runner import replay, reset_stream

_NUM_BATCHES = 3


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV data per record rather than per file, and count the records by outcome."""
    layer = Warehouse(spark, output_dir).bronze
    batches = split_by_file(read_table(spark, data_dir, EXTRACTS), _NUM_BATCHES)
    _backfill(batches, loads.ingest_records, layer, [*BRONZE, REJECTED_RECORDS])
    release = layer.current()
    reason_col = lit("loaded").alias("reason")
    loaded_dfs = {
        table: release.read(table).select("file_name", reason_col) for table in BRONZE
    }
    outcomes_df = union_by_name(
        [union_with_labels("target_table", loaded_dfs), release.read(REJECTED_RECORDS)]
    )
    return outcomes_df.groupBy("target_table", col("reason").alias("outcome")).agg(
        count("*").alias("records"), count_distinct("file_name").alias("file_count")
    )


def stream_silver_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and clean incoming sales lines into silver."""
    layer = Warehouse(spark, output_dir).silver
    batches = _read_delivery_batches(spark, data_dir, SALES)
    tables = [SALES, loads.MISDATED_SALES]
    _backfill(batches, loads.clean_sales_once, layer, tables, load_time=LOAD_TIME)
    return layer.read(SALES).select(*CLEANED[SALES])


def stream_latest_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest cleaned record per customer from changes that arrive out of order."""
    layer = Warehouse(spark, output_dir).silver
    batches = _read_delivery_batches(spark, data_dir, CUSTOMERS)
    _backfill(batches, loads.track_latest_customers, layer, [loads.CURRENT_CUSTOMERS])
    return layer.read(loads.CURRENT_CUSTOMERS)


def stream_fact_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load incoming sales lines as facts, with surrogate keys from one dimension snapshot."""
    layer = Warehouse(spark, output_dir).gold
    with layer.change() as draft:
        store_dimensions(draft, read_silver(spark, data_dir))
        draft.tables.pop(FACT_SALES, None)
    _backfill(
        _read_delivery_batches(spark, data_dir, SALES),
        loads.append_facts,
        layer,
        [FACT_SALES],
    )
    return layer.read(FACT_SALES)


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily totals as new, late and corrected sales lines arrive."""
    layer = Warehouse(spark, output_dir).marts
    batches = _read_delivery_batches(spark, data_dir, SALES)
    tables = [SALES, quarantine_of(SALES), loads.DAILY_SALES]
    _backfill(batches, loads.total_daily_sales, layer, tables, load_time=LOAD_TIME)
    return layer.read(loads.DAILY_SALES)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count data quality violations in incoming sales lines by arrival hour."""
    layer = Warehouse(spark, output_dir).audit
    silver = read_silver(spark, data_dir)
    batches = _read_delivery_batches(spark, data_dir, SALES)
    _backfill(
        batches, loads.monitor_quality, layer, [loads.HOURLY_FAULTS], silver=silver
    )
    return layer.read(loads.HOURLY_FAULTS)


def _read_delivery_batches(
    spark: SparkSession, data_dir: str, table: str
) -> list[DataFrame]:
    return split_by_arrival_time(
        read_table(spark, data_dir, DELIVERIES[table]), _NUM_BATCHES
    )


def _backfill(
    batches: list[DataFrame],
    load: Callable[..., None],
    layer: Layer,
    tables: Iterable[str],
    **options: object,
) -> None:
    reset_stream(layer, load.__name__, tables)
    replay(batches, partial(load, layer=layer, **options))
