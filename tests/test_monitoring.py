"""Test plausibility checks and pattern profiles on synthetic data with hand-computed results."""

from datetime import date, timedelta

import pytest

from starloom.plans.profiling.patterns import count_patterns, compute_pattern_drift
from starloom.plans.quality.plausibility import (
    check_daily_volumes,
    find_inconsistent_orders,
    find_premature_sales,
)
from starloom.schemas import BRONZE, LOCATIONS
from tests.comparing import to_multiset, create_df

SALES_LINE_SCHEMA = (
    "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date"
)
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def test_orders_are_inconsistent_only_when_non_null_values_conflict(spark):
    orders = {
        "agrees": [(1, MONDAY), (1, MONDAY), (None, None)],
        "two buyers": [(1, MONDAY), (2, MONDAY)],
        "all at odds": [(1, MONDAY), (2, TUESDAY)],
        None: [(1, MONDAY), (2, TUESDAY)],
    }
    lines = [
        (order, "X", *line)
        for order, order_lines in orders.items()
        for line in order_lines
    ]
    inconsistent_df = find_inconsistent_orders(
        create_df(spark, lines, SALES_LINE_SCHEMA)
    )
    assert dict(inconsistent_df["sls_ord_num", "conflicts"].collect()) == {
        "two buyers": "customer",
        "all at odds": "customer,order_date",
    }


def test_sale_is_premature_only_before_earliest_dimension_record(spark):
    lines = [
        ("in time", "old", 1, MONDAY),
        ("early", "new", 2, MONDAY),
        ("stray", "?", 3, MONDAY),
    ]
    product_versions = [
        ("old", MONDAY),
        ("old", TUESDAY),
        ("new", TUESDAY),
        ("new", None),
    ]
    premature_df = find_premature_sales(
        create_df(spark, lines, SALES_LINE_SCHEMA),
        create_df(spark, product_versions, "prd_key string, prd_start_dt date"),
        create_df(
            spark,
            [(1, MONDAY), (1, TUESDAY), (2, None)],
            "cst_id bigint, cst_create_date date",
        ),
    )
    assert premature_df[
        "sls_ord_num", "before_product", "before_customer"
    ].collect() == [("early", True, False)]


@pytest.mark.parametrize(
    ("usual", "last", "verdict"),
    [(100, 0, "low"), (100, 200, "high"), (100, 160, "normal"), (2, 0, "normal")],
)
def test_flags_missing_or_doubled_daily_volume(spark, usual, last, verdict):
    volumes = {
        MONDAY + timedelta(weeks=n): count
        for n, count in enumerate([usual] * 4 + [last])
    }
    lines = [(day,) for day, count in volumes.items() for _ in range(count)] + [(None,)]
    daily_df = check_daily_volumes(
        create_df(spark, lines, "sls_order_dt date"), today=max(volumes)
    )
    assert max(daily_df.collect()) == (max(volumes), last, usual, verdict)


def test_constant_daily_volume_is_never_flagged(spark):
    days = [MONDAY + timedelta(days=n) for n in range(35)]
    outlier_dates = [date(1899, 12, 31), date(1900, 1, 1), MONDAY - timedelta(weeks=2)]
    sales_df = create_df(spark, zip(days * 100 + outlier_dates), "sls_order_dt date")
    statuses = dict(
        check_daily_volumes(sales_df, today=days[-1])["order_date", "verdict"].collect()
    )
    assert set(statuses) == {*days, *outlier_dates[1:]}
    assert set(statuses.values()) == {None, "normal"}
    assert [statuses[day] for day in days[1::7]] == [
        None,
        None,
        None,
        "normal",
        "normal",
    ]


def test_patterns_preserve_separators_padding_and_nulls(spark):
    ids = zip(["KD-01", "AB-99", "kd01 ", "Éé", "", None])
    patterns_df = count_patterns(
        {"ids": create_df(spark, ids, "cid string")}, {"ids": ["cid"]}
    )
    assert dict(patterns_df["pattern", "row_count"].collect()) == {
        "AA-99": 2,
        "aa99 ": 1,
        "Aa": 1,
        "": 1,
        None: 1,
    }


def test_pattern_drift_detects_format_changes_not_value_changes(spark):
    def make_locations(*rows):
        return {LOCATIONS: create_df(spark, rows, BRONZE[LOCATIONS])}

    baseline = make_locations(("K-1", "DE"), ("K-2", "US"))
    new_batch = make_locations(("K-3", "FR"), ("K4", "NO"), ("K5", "SE"), (None, "DK"))
    assert to_multiset(compute_pattern_drift(baseline, new_batch)) == to_multiset(
        [(LOCATIONS, "cid", 2, 4, 3, 0.75), (LOCATIONS, "cntry", 2, 4, 0, 0.0)]
    )
