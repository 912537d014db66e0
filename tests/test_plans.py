"""Test the physical plans of queries over sales, the largest table."""

import re

import pytest

from starloom.catalog import JOBS
from starloom.plans.layers.silver import read_silver
from starloom.schemas import CUSTOMERS, SALES
from tests.comparing import get_physical_plan

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_LIMIT = 8000


def get_sales_scan_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(sls_.*)>", get_physical_plan(df))
    return [
        set(re.findall(r"(\w+):", schema)) for schema in schemas if "_dt:int" in schema
    ]


@pytest.mark.parametrize("name", ["fact_sales", "sales_star", "dq_sales_dates"])
def test_sales_are_scanned_once_without_shuffle_when_dimensions_are_small(
    spark, sample_dir, name
):
    result_df = JOBS[name](spark, sample_dir("0.001"))
    assert len(get_sales_scan_columns(result_df)) == 1
    assert not re.search(r"\bExchange", get_physical_plan(result_df))


def test_report_prunes_unused_columns(spark, sample_dir):
    result_df = JOBS["cohort_retention"](spark, sample_dir("0.001"))
    assert get_sales_scan_columns(result_df) == [{"sls_cust_id", "sls_order_dt"}]


def test_raw_date_profile_prunes_columns_and_avoids_shuffle(spark, sample_dir):
    plan = get_physical_plan(JOBS["profile_order_dates"](spark, sample_dir("0.001")))
    assert "Exchange" not in plan and "sls_price" not in plan


def test_selecting_only_customer_ids_skips_deduplication_sort(spark, sample_dir):
    plan = get_physical_plan(
        read_silver(spark, sample_dir("0.001"))[CUSTOMERS].select("cst_id")
    )
    assert "ReadSchema: struct<cst_id:bigint>" in plan and "Sort" not in plan
    assert "PushedFilters: [IsNotNull(cst_id)]" in plan


def test_sales_codegen_stays_below_jit_limit(spark, sample_dir, configure, capsys):
    configure({"spark.sql.adaptive.enabled": "false"})
    data_dir = sample_dir("0.001")
    read_silver(spark, data_dir)[SALES].explain("codegen")
    for name in (
        "sales_star",
        "dq_sales_dates",
        "dq_sales_orphans",
        "shipping_performance",
    ):
        JOBS[name](spark, data_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_LIMIT
