"""Test reports against hand-calculated results. All data is synthetic."""

from datetime import date, timedelta

import pytest

from starloom.catalog import JOBS
from starloom.plans.layers.gold import customer_attributes
from starloom.plans.layers.silver import read_silver
from starloom.plans.reports.customers import revenue_bridge
from starloom.plans.reports.products import compute_abc_classes
from starloom.plans.reports.sales import cube
from starloom.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES
from tests.awkward import write_tables
from tests.comparing import to_multiset, connect, create_df, max_partition_rows
from tests.rows import make_customer, make_product


def test_revenue_bridge_accounts_for_all_changes_between_complete_years(spark):
    amounts = {
        1: {2021: 10, 2022: 15, 2023: 15},
        2: {2021: 7, 2023: 3},
        None: {2022: 99},
    }
    rows = [
        (cust, date(y, 6, 1), n)
        for cust, years in amounts.items()
        for y, n in years.items()
    ]
    sales = create_df(
        spark, rows, "sls_cust_id bigint, sls_order_dt date, sls_sales bigint"
    )
    assert to_multiset(revenue_bridge(sales, today=date(2024, 7, 1))) == to_multiset(
        [
            (2021, "new", 2, 17),
            (2022, "grew", 1, 5),
            (2022, "lost", 1, -7),
            (2023, "steady", 1, 0),
            (2023, "returned", 1, 3),
        ]
    )


def test_abc_class_includes_product_that_crosses_threshold(spark, either_size):
    amounts = {"P1": 70, "P2": 20, "P3": 5, "P4": 5, "refunded": -9, None: 500}
    rows = [(product, date(2024, 1, 1), amount) for product, amount in amounts.items()]
    sales = create_df(
        spark, rows, "sls_prd_key string, sls_order_dt date, sls_sales bigint"
    )
    assert to_multiset(
        compute_abc_classes(sales)["product_number", "cumulative_share", "abc_class"]
    ) == to_multiset(
        [("P1", 0.7, "A"), ("P2", 0.9, "A"), ("P3", 0.95, "B"), ("P4", 1.0, "C")]
    )


def test_cube_matches_spark_builtin_cube(spark):
    star = spark.range(3000).selectExpr(
        "make_date(2020 + nullif(id % 4, 0), 1, 1) AS order_date",
        "string(nullif(id % 5, 0)) AS country",
        "string(nullif(id % 7, 0)) AS category",
        "if(id % 3 = 0, 'catch-all', string(nullif(id % 331, 1))) AS order_number",
        "nullif(id % 97, 0) AS customer_id",
        "int(id % 3) AS quantity",
        "id AS sales_amount",
    )
    expected = spark.sql(
        """
        SELECT year(order_date), country, category, count(*),
            count(DISTINCT order_number), count(DISTINCT customer_id),
            sum(quantity), sum(sales_amount)
        FROM {star} GROUP BY CUBE (year(order_date), country, category)
        """,
        star=star,
    )
    assert to_multiset(cube(star).drop("grouped_by")) == to_multiset(expected)


@pytest.mark.parametrize(
    ("name", "figure"),
    [
        ("sales_cube", "line_count"),
        ("top_products", "quantity"),
        ("shipping_performance", "line_count"),
        ("layer_reconciliation", "gold_rows"),
    ],
)
def test_reports_aggregate_trillion_fact_rows_without_materializing(
    spark, tmp_path, name, figure
):
    tables = {
        CUSTOMERS: [(1, "K1", *[None] * 5)],
        LOCATIONS: [("K1", "DE")] * 10_000,
        PRODUCTS: [(1, "AB-CD-X", *[None] * 5)] * 10_000,
        SALES: [("O1", "X", 1, *[20240101] * 3, 1, 1, 1)] * 10_000,
    }
    assert JOBS[name](spark, write_tables(tmp_path, tables)).first()[figure] == 10**12


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a skewed dataset: one customer with one sale and 200,000 rows in each ERP table."""
    birthdates = [date(1950, 1, 1) + timedelta(days=n % 10_000) for n in range(200_000)]
    tables = {
        CUSTOMERS: [make_customer(1, "K1")],
        DEMOGRAPHICS: [("K1", birthdate, "F") for birthdate in birthdates],
        LOCATIONS: [("K1", f"Land {n % 10_000}") for n in range(200_000)],
        PRODUCTS: [make_product(1, "AB-CD-X")],
        SALES: [("O1", "X", 1, 20240101, 20240102, 20240102, 1, 1, 1)],
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


@pytest.mark.parametrize(
    ("name", "figure"),
    [
        ("gold_join_fanout", "sum(row_count)"),
        ("gold_gender_sources", "sum(row_count)"),
        ("sales_cube", "max(line_count)"),
        ("sales_monthly_trend", "sum(sales_amount)"),
        ("top_products", "sum(quantity)"),
        ("shipping_performance", "sum(line_count)"),
        ("order_backlog", "sum(open_lines)"),
        ("layer_reconciliation", "sum(gold_rows)"),
    ],
)
def test_join_fanout_is_counted_without_materializing(spark, crowded_dir, name, figure):
    assert JOBS[name](spark, crowded_dir).selectExpr(figure).first()[0] == 200_000**2


def test_golden_records_avoid_erp_join_fanout(spark, crowded_dir):
    assert JOBS["customer_golden_crosswalk"](spark, crowded_dir).collect() == [(1, 1)]
    [merged] = JOBS["customer_golden_records"](spark, crowded_dir).collect()
    assert (merged.customer_ids, merged.country, merged.birthdate.year) == (
        1,
        "Land 0",
        1950,
    )


def test_single_customer_fanout_is_distributed_across_partitions(spark, tmp_path):
    tables = {
        CUSTOMERS: [make_customer(1, "K1")],
        DEMOGRAPHICS: [("K1", None, "F")] * 1000,
        LOCATIONS: [("K1", "DE")] * 1000,
    }
    attributes_df = customer_attributes(
        read_silver(spark, write_tables(tmp_path, tables))
    )
    assert max_partition_rows(attributes_df) < 1000**2 / 4
