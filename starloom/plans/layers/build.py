"""Full warehouse build from CSV records: reset, load, clean, publish and optionally check."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starloom.concurrency import run_concurrently
from starloom.errors import RefreshFailed
from starloom.functions.dates import timestamp_ntz_literal
from starloom.plans.layers.bronze import load_bronze, store_extracts, read_stored_bronze
from starloom.plans.layers.gold import publish_gold
from starloom.plans.layers.silver import refresh_silver, read_stored_silver
from starloom.plans.quality.gold_checks import check_gold
from starloom.plans.quality.silver_checks import check_silver
from starloom.schemas import Tables
from starloom.sources.warehouse import Warehouse

FAILED_REFRESHES = "failed_refreshes"

log = logging.getLogger(__name__)


def build_warehouse(
    warehouse: Warehouse,
    records: DataFrame,
    load_time: datetime,
    run_checks: bool = False,
    resume: bool = False,
    before_table: Callable[[str], None] | None = None,
) -> bool:
    """Rebuild all three layers from ``records`` and return whether the silver refresh succeeded.

    On failure, silver and gold stay empty and the reason is recorded in the audit tables. With
    ``resume``, layers already published by an interrupted build with the same load time are kept.
    ``before_table`` is passed to ``refresh_silver``.
    """
    load_id = load_time.isoformat()
    if not (resume and warehouse.bronze.current().notes.get("load_id") == load_id):
        warehouse.reset()
        load_bronze(warehouse.bronze, records, load_id=load_id)
    refreshed = warehouse.silver.current().notes.get(
        "load_time"
    ) == load_id or try_refresh_silver(
        warehouse,
        read_stored_bronze(warehouse.bronze.current()),
        load_time,
        before_table,
    )
    register_upstream_layers = partial(warehouse.register, "bronze", "silver")
    run_concurrently(
        warehouse.spark, [partial(publish_gold, warehouse), register_upstream_layers]
    )
    if run_checks:
        check_silver(
            warehouse.audit,
            read_stored_silver(warehouse.silver.current()),
            load_time.date(),
        )
        check_gold(warehouse)
    return refreshed


def load_extracts(warehouse: Warehouse, extracts: Tables, load_time: datetime) -> None:
    """Load and register all three layers from six typed tables. Invalid dates become null."""
    with warehouse.bronze.change() as bronze:
        store_extracts(bronze, extracts)
    refresh_silver(
        warehouse.silver, read_stored_bronze(bronze), load_time, strict=False
    )
    publish_gold(warehouse)
    warehouse.register("bronze", "silver")


def try_refresh_silver(
    warehouse: Warehouse,
    bronze: Tables,
    load_time: datetime,
    before_table: Callable[[str], None] | None = None,
) -> bool:
    """Refresh silver and return True, or audit the ``RefreshFailed`` and return False."""
    try:
        refresh_silver(warehouse.silver, bronze, load_time, before_table=before_table)
    except RefreshFailed as error:
        log.warning("silver keeps its earlier tables: %s", error)
        audit_entry = warehouse.spark.range(1, numPartitions=1).select(
            timestamp_ntz_literal(load_time).alias("load_time"),
            lit(str(error)).alias("reason"),
        )
        with warehouse.audit.change() as draft:
            draft.append(FAILED_REFRESHES, audit_entry)
        return False
    return True
