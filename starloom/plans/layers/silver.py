"""Silver layer: deduplicate, standardize, re-key and repair the six raw tables."""

import re
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, when

from starloom.concurrency import run_concurrently
from starloom.errors import RefreshFailed
from starloom.functions import cleansing
from starloom.functions.codegen import prevent_inlining
from starloom.functions.dates import (
    INVALID_DATE_MESSAGE,
    int_to_date,
    is_invalid_date,
    timestamp_ntz_literal,
)
from starloom.functions.ordering import Preference, prefer_latest_date
from starloom.operators.versions import deduplicate_by_key, with_validity_end
from starloom.schemas import (
    BRONZE,
    CATEGORIES,
    CLEANED,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOADED_AT,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATES,
    SALES_MEASURES,
    SILVER,
    Tables,
)
from starloom.sources.layer import Layer
from starloom.sources.release import Release
from starloom.sources.tables import TODAY, LazyTables, read_bronze

# Canonical labels and the source values that map to them.
MARITAL_STATUSES = {"Single": ["S"], "Married": ["M"]}
CRM_GENDERS = {"Female": ["F"], "Male": ["M"]}
ERP_GENDERS = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}
PRODUCT_LINES = {
    "Mountain": ["M"],
    "Road": ["R"],
    "Touring": ["T"],
    "Other Sales": ["S"],
}
COUNTRIES = {"Germany": ["DE"], "United States": ["US", "USA"]}

# Prefix that the ERP adds to some customer numbers.
ERP_ID_PREFIX = "NAS"

# Raw columns that break ties between versions with the same date, in priority order.
CUSTOMER_TIEBREAKERS = [
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
]
PRODUCT_TIEBREAKERS = ["prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]

Rules = dict[str, Column]


def customer_rules() -> Rules:
    """Return rules that trim names and map codes to labels."""
    return {
        "cst_firstname": cleansing.trim_text(col("cst_firstname")),
        "cst_lastname": cleansing.trim_text(col("cst_lastname")),
        "cst_marital_status": cleansing.decode(
            col("cst_marital_status"), MARITAL_STATUSES
        ),
        "cst_gndr": cleansing.decode(col("cst_gndr"), CRM_GENDERS),
    }


def product_rules() -> Rules:
    """Return rules that split the product key and clean the cost, product line and end date.

    The raw key is a five-character category, a separator and the product number.
    """
    key = col("prd_key")
    return {
        "cat_id": cleansing.replace_delimiter(
            cleansing.key_segment(key, 1, 5), "-", "_"
        ),
        "prd_key": cleansing.key_segment(key, 7),
        "prd_cost": cleansing.fill_missing(col("prd_cost"), 0),
        "prd_line": cleansing.decode(col("prd_line"), PRODUCT_LINES),
        "prd_end_dt": col("recomputed_end_dt"),
    }


def sales_rules(strict: bool = False) -> Rules:
    """Return rules that parse dates and repair the amount and price, each from the raw values.

    An invalid date becomes null, or fails the job if ``strict``.
    """
    measures = [col(name) for name in SALES_MEASURES]
    rules = {name: int_to_date(name, strict) for name in SALES_DATES} | {
        "sls_sales": cleansing.repair_amount(*measures),
        "sls_price": cleansing.repair_price(*measures),
    }
    return {name: prevent_inlining(rule) for name, rule in rules.items()}


def demographic_rules(today: date) -> Rules:
    """Return rules that convert ids to CRM format, null future birthdates and normalize genders."""
    return {
        "cid": cleansing.strip_prefix(col("cid"), ERP_ID_PREFIX),
        "bdate": cleansing.null_if_future(col("bdate"), today),
        "gen": cleansing.decode(col("gen"), ERP_GENDERS),
    }


def location_rules() -> Rules:
    """Return rules that convert ids to CRM format and map known country codes to names."""
    return {
        "cid": cleansing.replace_delimiter(col("cid"), "-", ""),
        "cntry": cleansing.canonicalize(col("cntry"), COUNTRIES),
    }


def cleaning_rules(table: str, today: date) -> Rules:
    """Return a table's cleaning expressions by column, to apply after ``prepare_source_rows``."""
    return {
        CUSTOMERS: customer_rules,
        PRODUCTS: product_rules,
        SALES: sales_rules,
        DEMOGRAPHICS: partial(demographic_rules, today),
        LOCATIONS: location_rules,
        CATEGORIES: dict,
    }[table]()


def latest_customer_first() -> Preference:
    """Return the customer deduplication order: null creation date first, then the latest."""
    return prefer_latest_date("cst_create_date", null_wins=True)


def prepare_source_rows(
    table: str, raw: DataFrame, extra_tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Prepare raw rows for cleaning, returning one row per silver row.

    Customers are deduplicated to the latest version per id. Source product end dates are
    unreliable, so each version gets a ``recomputed_end_dt`` derived from the next version. The
    ``extra_tiebreakers`` columns are kept and break ties between otherwise equal rows.
    """
    if table == CUSTOMERS:
        keyed = raw.select(*BRONZE[CUSTOMERS], *extra_tiebreakers).filter(
            isnotnull("cst_id")
        )
        return deduplicate_by_key(keyed, ["cst_id"], latest_customer_first())
    if table == PRODUCTS:
        return with_validity_end(
            raw,
            ["prd_key"],
            "prd_start_dt",
            [*PRODUCT_TIEBREAKERS, *extra_tiebreakers],
            "recomputed_end_dt",
        )
    return raw


def clean_table(table: str, raw: DataFrame, today: date) -> DataFrame:
    """Clean one raw table into silver rows, without the load timestamp."""
    cleaned = prepare_source_rows(table, raw).withColumns(cleaning_rules(table, today))
    return cleaned.select(*CLEANED[table])


def clean(bronze: Tables, today: date) -> Tables:
    """Return silver as lazy DataFrames over bronze, so only what a caller selects is computed."""
    return LazyTables(BRONZE, lambda table: clean_table(table, bronze[table], today))


def read_silver(spark: SparkSession, data_dir: str, today: date = TODAY) -> Tables:
    """Return lazy silver DataFrames over the raw tables in ``data_dir``."""
    return clean(read_bronze(spark, data_dir), today)


def read_stored_silver(release: Release) -> Tables:
    """Read the silver tables of a release, without the load timestamp."""
    return LazyTables(
        CLEANED, lambda table: release.read(table).select(*CLEANED[table])
    )


def with_load_time(df: DataFrame, load_time: datetime) -> DataFrame:
    """Add the load timestamp, which is the same for every row in a load."""
    return df.withColumn(LOADED_AT, timestamp_ntz_literal(load_time))


def first_invalid_sales_date() -> Column:
    """Return a raw sales line's first eight-character date that is invalid, or null if none."""
    return coalesce(*(when(is_invalid_date(d), col(d)) for d in SALES_DATES))


def refresh_silver(
    layer: Layer,
    bronze: Tables,
    load_time: datetime,
    tables: Sequence[str] = tuple(SILVER),
    strict: bool = True,
    before_table: Callable[[str], None] | None = None,
) -> Release:
    """Rebuild the given silver tables concurrently and publish them atomically.

    If ``strict``, an invalid sales date raises ``RefreshFailed`` instead of becoming null.
    ``before_table`` is called before each table is written and may raise to abort the refresh.
    """
    with layer.change() as draft:

        def rebuild_table(table: str) -> None:
            if before_table:
                before_table(table)
            if table == SALES:
                cleaned = bronze[SALES].withColumns(sales_rules(strict))
            else:
                cleaned = clean_table(table, bronze[table], load_time.date())
            draft.create(table, SILVER[table])
            draft.append(table, with_load_time(cleaned, load_time))

        try:
            run_concurrently(
                layer.spark, [partial(rebuild_table, table) for table in tables]
            )
        except (PySparkException, Py4JJavaError) as error:
            if match := re.search(f"{INVALID_DATE_MESSAGE}(-?[0-9]+)", str(error)):
                raise RefreshFailed(
                    f"{SALES} holds the impossible date {match[1]}"
                ) from error
            raise
        draft.notes["load_time"] = load_time.isoformat()
    return draft
