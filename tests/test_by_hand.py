"""Test jobs on small synthetic inputs against hand-computed results, independent of any SQL."""

from datetime import date, datetime

import pytest

from starloom.catalog import JOBS
from starloom.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DELIVERIES,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests.awkward import write_tables
from tests.comparing import to_multiset, create_df
from tests.rows import make_customer, make_sales_line, make_product

Y2020, Y2021, Y2022, Y2023 = (date(year, 1, 1) for year in range(2020, 2024))
END_OF_2020 = date(2020, 12, 31)
FUTURE = date(2030, 1, 1)
RECEIVED = datetime(2024, 11, 1)

# One or two data quality issues of each type. No customer number is null, so NOT IN can find unmatched keys.
DIRTY_INPUTS = {
    CUSTOMERS: [
        make_customer(1, "K1", Y2020, " Ann"),
        make_customer(1, "K1", Y2021, status="m "),
        make_customer(2, "K2", Y2020),
        make_customer(None, "K3", Y2020),
    ],
    PRODUCTS: [
        (1, "AB-CD-X", "Tent", 1, "M", Y2020, Y2022),
        make_product(2, "AB-CD-X", Y2021, cost=-1),
        make_product(2, "ZZ-ZZ-Y", Y2020, cost=None),
    ],
    SALES: [
        make_sales_line("O1", 20240105),
        make_sales_line("O2 ", 0, customer=9, measures=(None, 4, 5)),
        make_sales_line(None, 20260101, product="W", measures=(7, 2, -3)),
        ("O4", "X", 2, 20240105, 20240104, 20240109, 0, 1, None),
    ],
    DEMOGRAPHICS: [("NASK1", date(1950, 1, 1), "female"), ("NASnas k2", FUTURE, None)],
    LOCATIONS: [("K-1", "DE"), ("K-3", "Peru")],
    CATEGORIES: [("AB_CD", "Gear", "Tents ", "No")],
    DELIVERIES[PRODUCTS]: [(*make_product(3, "ZZ-ZZ-Y", Y2021), RECEIVED)],
    DELIVERIES[SALES]: [
        (*make_sales_line(str(day), day), RECEIVED)
        for day in (20240430, 20240501, None)
    ],
}

EXPECTED_PROFILES = {
    "customer_dedup_audit": [
        (*DIRTY_INPUTS[CUSTOMERS][0], 2, "superseded"),
        (*DIRTY_INPUTS[CUSTOMERS][1], 1, "kept"),
        (*DIRTY_INPUTS[CUSTOMERS][2], 1, "kept"),
        (*DIRTY_INPUTS[CUSTOMERS][3], None, "keyless"),
    ],
    "profile_keys": [
        ("profile_customer_key", 1, 2, 2),
        ("profile_customer_key", None, 1, 1),
        ("profile_product_key", 2, 2, 2),
    ],
    "profile_padding": [
        ("profile_first_name", " Ann", 1),
        ("profile_order_number", "O2 ", 1),
        ("profile_order_number", None, 1),
        ("profile_category_spaces", "Gear", 1),
    ],
    "profile_code_values": [
        ("cst_gndr", "F", "Female", 4, 1),
        ("cst_marital_status", "S", "Single", 3, 1),
        ("cst_marital_status", "m ", "Married", 1, 2),
        ("prd_line", "M", "Mountain", 3, 1),
        ("gen", "female", "Female", 1, 1),
        ("gen", None, "n/a", 1, 2),
        ("cntry", "DE", "Germany", 1, 1),
        ("cntry", "Peru", "Peru", 1, 2),
        ("cat", "Gear", "Gear", 1, 1),
        ("subcat", "Tents ", "Tents ", 1, 1),
        ("maintenance", "No", "No", 1, 1),
    ],
    "profile_products": [
        (*DIRTY_INPUTS[PRODUCTS][0], END_OF_2020, False, False),
        (*DIRTY_INPUTS[PRODUCTS][1], None, True, True),
        (*DIRTY_INPUTS[PRODUCTS][2], None, True, True),
    ],
    "profile_product_refs": [
        ("never_sold", 2, "ZZ-ZZ-Y", "Y", True),
        ("unknown_category", 2, "ZZ-ZZ-Y", "ZZ_ZZ", True),
    ],
    "profile_unmatched_keys": [
        ("profile_sales_product_ref", "W", 1, True),
        ("profile_sales_customer_ref", "9", 1, True),
        ("profile_demographic_ref", "nas k2", 1, True),
        ("profile_location_ref", "K3", 1, True),
    ],
    "profile_unmatched_sales": [
        ("profile_sales_product_ref", *DIRTY_INPUTS[SALES][2]),
        ("profile_sales_customer_ref", *DIRTY_INPUTS[SALES][1]),
    ],
    "profile_unmatched_erp": [
        ("profile_demographic_ref", "nas k2", FUTURE, None, None),
        ("profile_location_ref", "K3", None, None, "Peru"),
    ],
    "profile_order_number": DIRTY_INPUTS[SALES][1:3],
    "profile_order_dates": [
        ("O2 ", "X", None, 0, 0, True, True, True, False),
        (None, "W", 20260101, 20260101, 20260101, False, False, True, False),
        ("O4", "X", 20240105, 20240104, 20240109, False, False, False, True),
    ],
    "profile_measures": [(0, 1, None, 1, 1), (7, 2, -3, 1, 2), (None, 4, 5, 1, 3)],
    "profile_birthdates": [
        ("earliest", date(1950, 1, 1), 1),
        ("latest", FUTURE, 1),
        ("future", FUTURE, 1),
    ],
    "delivery_profile": [
        (
            "product_validity",
            PRODUCTS,
            2,
            "ZZ-ZZ-Y",
            Y2020,
            None,
            END_OF_2020,
            *[None] * 3,
        ),
        ("product_validity", DELIVERIES[PRODUCTS], 3, "ZZ-ZZ-Y", Y2021, *[None] * 5),
        ("date_bounds", DELIVERIES[SALES], *[None] * 5, "20240430", "X", 20240430),
    ],
    "erp_key_recovery": [
        ("dq_demographic_ref", "nas k2", 1, "K2", 1, 2),
        ("dq_location_ref", "K3", 1, "K3", 0, None),
    ],
}

SHOP_INPUTS = {
    CUSTOMERS: [
        make_customer(1, "K1", Y2020),
        make_customer(1, "K1", Y2021, " Ann"),
        make_customer(2, "K2"),
    ],
    DELIVERIES[CUSTOMERS]: [(*make_customer(1, "K1", Y2022, status="M"), RECEIVED)],
    PRODUCTS: [
        make_product(1, "AB-CD-X", cost=4),
        make_product(2, "AB-CD-Y", Y2021, cost=30),
    ],
    DELIVERIES[PRODUCTS]: [
        (*make_product(3, "AB-CD-X", Y2022, cost=5), RECEIVED),
        (*make_product(4, "AB-CD-Z", Y2023), RECEIVED),
    ],
    CATEGORIES: [("AB_CD", "Gear", "Tents", "No")],
    SALES: [
        ("O1", "X", 1, 20230110, 20230113, 20230111, 20, 2, 10),
        ("O1", "Y", 1, 20230112, 20230114, 20230120, 20, 1, 20),
        make_sales_line("O2", 20230301, customer=2, measures=(10, 1, 10)),
        make_sales_line("O3", 20240115, measures=(110, 1, 110)),
    ],
}
MARCH_2023 = date(2023, 3, 1)


@pytest.fixture(scope="module")
def dirty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("dirty"), DIRTY_INPUTS)


@pytest.mark.parametrize("name", EXPECTED_PROFILES)
def test_profile_detects_injected_quality_issues(spark, dirty, name):
    assert to_multiset(JOBS[name](spark, dirty)) == to_multiset(EXPECTED_PROFILES[name])


def test_repair_preview_is_sorted_by_repaired_amount(spark, dirty):
    assert JOBS["profile_measure_repair"](spark, dirty).collect() == [
        (None, "W", 7, 2, -3, 6, 3),
        ("O2 ", "X", None, 4, 5, 20, 5),
        ("O4", "X", 0, 1, None, None, 0),
    ]


def test_cleansing_impact_is_reported_per_column(spark, dirty):
    impact = {
        row[:2]: row[2:] for row in JOBS["cleansing_impact"](spark, dirty).collect()
    }
    assert impact[SALES, "sls_sales"] == (4, 1, 1, 1, 1)
    assert impact[SALES, "sls_order_dt"] == (4, 0, 1, 0, 3)
    assert impact[CUSTOMERS, "cst_firstname"] == (2, 0, 0, 0, 2)
    assert impact[PRODUCTS, "prd_cost"] == (3, 1, 0, 0, 2)


def test_column_profile_reports_summary_statistics(spark, dirty):
    column_stats = {
        row[:2]: row[2:] for row in JOBS["profile_columns"](spark, dirty).collect()
    }
    assert column_stats[CUSTOMERS, "cst_id"] == (4, 1, 0, 2, "1", "2", "1", 2)
    assert column_stats[SALES, "sls_prd_key"] == (4, 0, 0, 2, "W", "X", "X", 3)


def test_profiles_accept_custom_keys_and_date_bounds(spark, dirty):
    keys_df = create_df(
        spark, zip(["ZZ-ZZ-Y", "ZZ-ZZ-Y", "ab-cd-x", None]), "key string"
    )
    profile_df = JOBS["profile_products"](spark, dirty, keys_df)
    assert profile_df.collect() == EXPECTED_PROFILES["profile_products"][2:]

    def get_out_of_range_orders(**options):
        flagged_df = JOBS["profile_order_dates"](spark, dirty, **options).filter(
            "out_of_range"
        )
        return {row.sls_ord_num for row in flagged_df.collect()}

    assert get_out_of_range_orders(today=date(2026, 1, 1)) == {"O2 "}
    assert get_out_of_range_orders(bounds=(0, 20240104)) == {"O1", None, "O4"}
