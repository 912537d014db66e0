"""Test that every silver data quality check passes on valid rows and fails on invalid rows."""

import json
from datetime import date

import pytest

from starloom.plans.layers.silver import read_silver
from starloom.plans.quality import quarantine
from starloom.plans.quality.silver_checks import (
    FINDINGS,
    check_silver,
    build_silver_checks,
)
from starloom.schemas import (
    CATEGORIES,
    CLEANED,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starloom.sources.layer import Layer
from starloom.sources.tables import TODAY, read_table
from tests.comparing import create_df

MIN_VALID_DATE = date(1900, 1, 1)

VALID_ROWS = {
    CUSTOMERS: [(1, "K1", "Ann", "Lee\t", "Single", None, MIN_VALID_DATE)],
    PRODUCTS: [(1, "AB_CD", "X", "Tent", 5, "Road", TODAY, TODAY)],
    SALES: [("O1", "X", 1, MIN_VALID_DATE, TODAY, MIN_VALID_DATE, 6, 2, 3)],
    DEMOGRAPHICS: [("K1", TODAY, "n/a")],
    LOCATIONS: [("K1", "Germany")],
    CATEGORIES: [("AB_CD", "Gear", None, "No")],
}

# Synthetic rows that cleaning could never produce. Including each row twice violates every rule.
INVALID_ROWS = {
    CUSTOMERS: (2, "K2 ", "Bo", "Ek", "S", "F", None),
    PRODUCTS: (2, "ZZ_ZZ", "Y", " Tarp", 5, "R", date(1899, 12, 31), TODAY),
    SALES: (" O2", "gone", 9, TODAY, MIN_VALID_DATE, TODAY, 7, 2, 3),
    DEMOGRAPHICS: (" K1", date(2025, 1, 2), "F"),
    LOCATIONS: (None, "Norway "),
    CATEGORIES: ("AB_EF", "Gear", " ", "No"),
}


@pytest.fixture(scope="module")
def damaged(spark):
    return {
        t: create_df(
            spark, [*VALID_ROWS[t], INVALID_ROWS[t], INVALID_ROWS[t]], CLEANED[t]
        )
        for t in CLEANED
    }


def test_valid_rows_pass_all_34_checks(spark):
    silver = {
        table: create_df(spark, rows, CLEANED[table])
        for table, rows in VALID_ROWS.items()
    }
    report = check_silver(Layer(spark), silver, TODAY).collect()
    assert [(row.violations, row.passed) for row in report] == [(0, True)] * 34


def test_every_check_fails_on_invalid_rows_and_stores_findings(spark, damaged):
    audit_layer = Layer(spark)
    report = check_silver(audit_layer, damaged, TODAY).collect()
    assert all(row.violations in (1, 2) and not row.passed for row in report)
    findings = dict(audit_layer.read(FINDINGS).collect())
    assert set(findings) == set(build_silver_checks(TODAY))
    assert json.loads(findings["dq_location_ref"]) == {"cid": None, "cntry": "Norway "}


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("dq_customer_key", [{"cst_id": 2, "duplicate_count": 2}]),
        ("dq_product_line", [{"prd_line": "R", "row_count": 2}]),
        ("dq_product_category", [{"cat_id": "ZZ_ZZ"}]),
        ("dq_location_spaces", [{"cid": None, "cntry": "Norway "}] * 2),
        ("dq_unmatched_demographics", [{"cid": " K1"}] * 2),
        ("dq_missing_product_count", [{"sales_missing_products": 2}]),
    ],
)
def test_individual_check_returns_expected_violations(damaged, name, expected):
    violations_df = build_silver_checks(TODAY)[name].violations(damaged)
    assert [row.asDict() for row in violations_df.collect()] == expected


def test_every_sales_line_is_accepted_or_quarantined_after_rerun(spark, awkward_dir):
    layer = Layer(spark)
    silver = read_silver(spark, awkward_dir)
    sales_df = read_table(spark, awkward_dir, SALES)
    for _ in range(2):
        stored = quarantine.load_with_quarantine(layer, sales_df, silver)
    accepted_df = quarantine.read_accepted_lines(stored)
    assert accepted_df.dtypes == list(CLEANED[SALES].items())
    assert (
        0
        < accepted_df.count()
        == sales_df.count() - quarantine.read_quarantined_lines(stored).count()
    )
    for name in ("dq_sales_measures", "dq_sales_product_ref", "dq_sales_customer_ref"):
        assert (
            build_silver_checks(TODAY)[name]
            .violations({**silver, SALES: accepted_df})
            .isEmpty()
        )
