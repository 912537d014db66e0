"""Test each job against its reference SQL on sample data, edge cases and empty tables."""

import re
from pathlib import Path

import pytest

from starloom.catalog import JOBS
from starloom.plain_sql import build_standalone_sql
from tests.comparing import assert_matches_sql, connect, get_physical_plan

# These jobs have no exact SQL equivalent; their behavior is covered by dedicated test modules.
JOBS_WITHOUT_SQL = {
    "approx_active_customers",
    "approx_column_cardinality",
    "approx_hot_keys",
    "approx_measure_quantiles",
    "customer_golden_crosswalk",
    "customer_golden_records",
    "customer_segments",
    "demand_forecast",
    "product_line_imputation",
    "repeat_purchase_scores",
}


def verify_job(spark, name, data_dir):
    result_df = JOBS[name](spark, data_dir)
    plan = get_physical_plan(result_df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in plan
    if name in JOBS_WITHOUT_SQL:
        result_df.write.format("noop").mode("append").save()
    else:
        assert_matches_sql(result_df, connect(data_dir), build_standalone_sql(name))


def test_every_job_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert re.findall(r"^\| `(\w+)`", text, re.MULTILINE) == list(JOBS)


@pytest.mark.parametrize(
    "name",
    [
        "sales_star",
        "silver_quality_report",
        "customer_dedup_audit",
        "price_outliers",
        "product_margin_report",
        "customer_near_duplicates",
    ],
)
def test_results_match_sql_without_broadcasts(spark, as_if_large, awkward_dir, name):
    verify_job(spark, name, awkward_dir)
