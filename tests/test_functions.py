"""Test column expressions against hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, struct

from starloom.functions import cleansing, dates, predicates
from starloom.plans.layers.silver import (
    COUNTRIES,
    CRM_GENDERS,
    ERP_GENDERS,
    product_rules,
)
from tests.comparing import create_df


def evaluate(spark, expression, values, column="x string"):
    result_df = create_df(spark, [(value,) for value in values], column).select(
        expression
    )
    return dict(zip(values, (row[0] for row in result_df.collect())))


TEXT_RULES = {
    "trimming removes spaces only": (
        cleansing.trim_text,
        {"  a b ": "a b", "\ta ": "\ta ", " ": "", None: None},
    ),
    "the CRM knows gender codes but not words": (
        lambda x: cleansing.decode(x, CRM_GENDERS),
        {
            " f": "Female",
            "M": "Male",
            "Female": "n/a",
            "F\t": "n/a",
            "": "n/a",
            None: "n/a",
        },
    ),
    "the ERP knows both": (
        lambda x: cleansing.decode(x, ERP_GENDERS),
        {" male ": "Male", "fEMALE": "Female", "f": "Female", "x": "n/a"},
    ),
    "other countries pass untouched": (
        lambda x: cleansing.canonicalize(x, COUNTRIES),
        {
            " USA ": "United States",
            "de": "de",
            "France ": "France ",
            " ": "n/a",
            None: "n/a",
        },
    ),
    "one prefix goes, by case": (
        lambda x: cleansing.strip_prefix(x, "NAS"),
        {
            "NASC1": "C1",
            "nasC1": "nasC1",
            "NASNAS1": "NAS1",
            "NAS": "",
            " NAS1": " NAS1",
        },
    ),
    "every delimiter goes": (
        lambda x: cleansing.replace_delimiter(x, "-", ""),
        {"-A--1-": "A1", "A_1": "A_1", None: None},
    ),
}


@pytest.mark.parametrize("case", TEXT_RULES)
def test_text_rules(spark, case):
    rule, expected = TEXT_RULES[case]
    assert evaluate(spark, rule(col("x")), expected) == expected


def test_product_key_splits_by_position(spark):
    rules = product_rules()
    expected = {"AB-CD-X-1": ("AB_CD", "X-1"), "AB": ("AB", ""), None: (None, None)}
    key_parts = struct(rules["cat_id"], rules["prd_key"])
    assert evaluate(spark, key_parts, expected, "prd_key string") == expected


def test_amount_and_price_are_each_repaired_from_raw_values(spark):
    int_min = -(2**31)
    expected = {
        (20, 2, 10): (20, 10, False),
        (None, 2, 10): (20, 10, True),
        (0, 2, 10): (20, 10, True),
        (25, 2, 10): (20, 10, True),
        (20, 2, -10): (20, 10, False),
        (27, 2, -10): (20, 13, True),
        (27, 2, None): (27, 13, False),
        (20, 2, 0): (0, 10, True),
        (None, 2, -10): (20, None, True),
        (-7, 2, None): (None, -3, True),
        (20, 0, None): (20, None, False),
        (20, None, 10): (20, 10, False),
        (int_min, -1, int_min): (int_min, 2**31, True),
        (1, 100_000, 100_000): (10**10, 100_000, True),
    }
    sales_df = create_df(spark, expected, "amount int, quantity int, price int")
    rules = (
        cleansing.repair_amount,
        cleansing.repair_price,
        cleansing.amount_needs_repair,
    )
    repaired_df = sales_df.select(
        *(rule(*map(col, sales_df.columns)) for rule in rules)
    )
    assert dict(zip(expected, repaired_df.collect())) == expected


def test_coalesce_sources_prefers_primary_unless_missing(spark):
    expected = {
        ("Male", "Female"): "Male",
        ("n/a", "Female"): "Female",
        (None, "Female"): "Female",
        ("n/a", None): "n/a",
    }
    coalesced_df = create_df(spark, expected, "crm string, erp string").select(
        cleansing.coalesce_sources(col("crm"), col("erp"))
    )
    assert [row[0] for row in coalesced_df.collect()] == list(expected.values())


def test_only_future_dates_are_set_to_null(spark):
    today = date(2025, 1, 1)
    past_date = date(1890, 1, 1)
    expected = {today: today, past_date: past_date, date(2025, 1, 2): None, None: None}
    rule = cleansing.null_if_future(col("x"), today)
    assert evaluate(spark, rule, expected, "x date") == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_date_parsing_matches_python_dates(spark, configure, ansi):
    def parse_date(number):
        try:
            parsed = date(number // 10_000, number // 100 % 100, number % 100)
        except ValueError:
            parsed = None
        return (parsed, parsed is None) if len(str(number)) == 8 else (None, False)

    configure({"spark.sql.ansi.enabled": ansi})
    years = [
        -1000,
        -101,
        -100,
        0,
        999,
        1000,
        1582,
        1900,
        2000,
        2023,
        2024,
        9999,
        10_000,
    ]
    numbers = [
        year * 10_000 + month_day
        for year in years
        for month_day in (*range(1400), 9999)
    ]
    result_col = struct(dates.int_to_date("x"), dates.is_invalid_date("x"))
    assert evaluate(spark, result_col, numbers, "x int") == {
        n: parse_date(n) for n in numbers
    }


def test_strict_parsing_raises_only_on_invalid_calendar_dates(spark):
    strict_date = dates.int_to_date("x", strict=True)
    expected = {20200229: date(2020, 2, 29), 0: None, 12345: None, None: None}
    assert evaluate(spark, strict_date, expected, "x int") == expected
    with pytest.raises(Exception, match="not a calendar date: 20200230"):
        evaluate(spark, strict_date, [20200230], "x int")


def test_truncate_to_hour_preserves_hour_in_dst_gap(spark):
    hour = dates.truncate_to_hour(
        dates.timestamp_ntz_literal(datetime(2025, 3, 9, 2, 30))
    )
    assert (
        spark.range(1).select(hour.cast("string")).first()[0] == "2025-03-09 02:00:00"
    )


def test_measure_validation_does_not_overflow(spark):
    sales_df = create_df(
        spark, [(6, 2, 3), (6, -2, -3), (1, 9, 2**62)], "a bigint, q int, p bigint"
    )
    results = sales_df.select(predicates.measures_unusable("a", "q", "p")).collect()
    assert [row[0] for row in results] == [False, True, True]
