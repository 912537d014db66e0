"""Test building, failure handling, resuming and republishing of bronze, silver and gold."""

from datetime import date, timedelta

import pytest

from starloom.errors import RefreshFailed
from starloom.plans.layers import jobs
from starloom.plans.layers.build import (
    FAILED_REFRESHES,
    try_refresh_silver,
    build_warehouse,
)
from starloom.plans.layers.gold import publish_gold, star_join, build_wide_sales
from starloom.plans.layers.silver import read_stored_silver
from starloom.schemas import (
    BRONZE,
    CUSTOMERS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    EXTRACTS,
    FACT_SALES,
    GOLD,
    INPUTS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SILVER,
)
from starloom.sources.tables import LOAD_TIME, read_bronze, read_table
from starloom.sources.warehouse import Warehouse
from tests.awkward import write_tables
from tests.comparing import to_multiset, create_df

VALID_LINE = ("O1", "X-1", 1, 20240101, 20240102, 20240103, 20, 2, 10)
INVALID_DATE_LINE = ("O2", "X-1", 1, 20240101, 20241131, 20240103, 20, 2, 10)


@pytest.fixture(scope="module")
def built(spark, awkward_dir):
    warehouse = Warehouse(spark)
    records = read_table(spark, awkward_dir, EXTRACTS)
    assert build_warehouse(warehouse, records, LOAD_TIME, run_checks=True)
    return warehouse


def test_sales_star_matches_hand_calculated_rows(spark, tmp_path):
    start = date(2020, 1, 1)
    tables = {
        CUSTOMERS: [(n, f"K{n}", " Ann ", "Lee", "s", None, start) for n in (1, 2)],
        LOCATIONS: [("K-2", "DE"), ("K-2", " ")],
        PRODUCTS: [
            (1, f"AB-{cat}-X-1", "Tent", None, "M ", start, start)
            for cat in ("CD", "EF")
        ],
        SALES: [VALID_LINE, ("O3", "gone", 2, *VALID_LINE[3:])],
    }
    star = jobs.sales_star(spark, write_tables(tmp_path, tables))
    columns = ["order_number", "product_key", "category_id", "customer_key", "country"]
    assert to_multiset(star.select(columns)) == to_multiset(
        [
            ("O1", 1, "AB_CD", 1, None),
            ("O1", 2, "AB_EF", 1, None),
            ("O3", None, None, 2, "Germany"),
            ("O3", None, None, 3, "n/a"),
        ]
    )


def test_views_match_declared_schemas(built):
    for layer, schemas in {"silver": SILVER, "gold": GOLD}.items():
        for table, schema in schemas.items():
            assert built.view(layer, table).dtypes == list(schema.items())


def test_quality_checks_write_findings_to_audit_layer(built):
    audit_tables = {
        "silver_findings",
        "gold_join_fanout",
        "gold_gender_sources",
        "gold_fact_orphans",
    }
    assert set(built.audit.current().tables) == audit_tables
    orphans_df = built.view("gold", FACT_SALES).filter("customer_key IS NULL")
    assert to_multiset(
        built.audit.read("gold_fact_orphans").select(orphans_df.columns)
    ) == to_multiset(orphans_df)


def test_gold_star_join_matches_wide_sales_from_silver(built):
    star = star_join(
        *(built.view("gold", t) for t in (FACT_SALES, DIM_PRODUCTS, DIM_CUSTOMERS))
    )
    assert to_multiset(star) == to_multiset(
        build_wide_sales(read_stored_silver(built.silver.current()))
    )


def test_publish_gold_is_idempotent(built):
    before = built.gold.current()
    publish_gold(built)
    assert built.gold.current() == before


def test_resumed_build_matches_uninterrupted_build(spark, awkward_dir, built, tmp_path):
    def fail_on_products(table):
        if table == PRODUCTS:
            raise ConnectionError

    records = read_table(spark, awkward_dir, EXTRACTS)
    interrupted = Warehouse(spark, str(tmp_path), "resumed_")
    with pytest.raises(ConnectionError):
        build_warehouse(interrupted, records, LOAD_TIME, before_table=fail_on_products)
    assert len(interrupted.silver.unused_folders()) == 5
    assert all(interrupted.silver.read(table).isEmpty() for table in SILVER)
    bronze_snapshot = interrupted.bronze.current()

    resumed = Warehouse(spark, str(tmp_path), "resumed_")
    assert build_warehouse(resumed, records, LOAD_TIME, resume=True)
    assert resumed.bronze.current() == bronze_snapshot
    for layer, tables in {"silver": SILVER, "gold": GOLD}.items():
        for table in tables:
            assert to_multiset(resumed.view(layer, table)) == to_multiset(
                built.view(layer, table)
            )


def test_build_drops_existing_tables_even_if_refresh_fails(spark):
    warehouse = Warehouse(spark)
    for layer in (warehouse.gold, warehouse.marts, warehouse.audit):
        layer.replace("leftover", spark.range(1))
    warehouse.silver.replace(SALES, spark.range(1))
    warehouse.register()
    record = ("a.csv", 2, SALES, ",".join(map(str, INVALID_DATE_LINE)))
    assert not build_warehouse(
        warehouse, create_df(spark, [record], INPUTS[EXTRACTS]), LOAD_TIME
    )
    assert warehouse.view("bronze", SALES).count() == 1
    assert warehouse.view("silver", SALES).isEmpty()
    assert warehouse.view("gold", FACT_SALES).isEmpty()
    assert {
        view.name for view in spark.catalog.listTables(f"{warehouse.prefix}gold")
    } == set(GOLD)
    assert warehouse.marts.current().tables == {}
    assert list(warehouse.audit.current().tables) == [FAILED_REFRESHES]
    assert not spark.catalog.tableExists(f"{warehouse.prefix}audit.leftover")


def test_failed_refresh_is_recorded_and_does_not_block_next_refresh(spark, awkward_dir):
    warehouse = Warehouse(spark)
    valid_bronze = dict(read_bronze(spark, awkward_dir))
    assert try_refresh_silver(warehouse, valid_bronze, LOAD_TIME)
    initial_snapshot = warehouse.silver.current()

    next_load_time = LOAD_TIME + timedelta(days=1)
    invalid_bronze = valid_bronze | {
        SALES: create_df(spark, [INVALID_DATE_LINE], BRONZE[SALES])
    }
    assert not try_refresh_silver(warehouse, invalid_bronze, next_load_time)
    assert warehouse.silver.current() == initial_snapshot
    [failure] = warehouse.audit.read(FAILED_REFRESHES).collect()
    assert failure.load_time == next_load_time and "20241131" in failure.reason

    assert try_refresh_silver(warehouse, valid_bronze, next_load_time)
    assert warehouse.silver.read(SALES).count() == initial_snapshot.read(SALES).count()


def test_strict_sales_load_failure_preserves_existing_table(spark, tmp_path):
    output_dir = str(tmp_path / "warehouse")
    jobs.silver_sales(
        spark, write_tables(tmp_path / "good", {SALES: [VALID_LINE]}), output_dir
    )
    invalid_dir = write_tables(tmp_path / "bad", {SALES: [INVALID_DATE_LINE]})
    with pytest.raises(RefreshFailed):
        jobs.silver_sales(spark, invalid_dir, output_dir, strict=True)
    assert Warehouse(spark, output_dir).silver.read(SALES).first().sls_ord_num == "O1"
    [lenient_row] = jobs.silver_sales(spark, invalid_dir, output_dir).collect()
    assert (lenient_row.sls_ord_num, lenient_row.sls_ship_dt) == ("O2", None)
