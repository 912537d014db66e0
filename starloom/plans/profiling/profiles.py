"""Exact data profiles of the bronze layer, each computed from the six raw tables."""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    struct,
    when,
)

from starloom.concurrency import run_concurrently
from starloom.functions.cleansing import amount_needs_repair
from starloom.functions.dates import has_eight_characters
from starloom.functions.ordering import ascending
from starloom.functions.predicates import (
    any_missing,
    any_of,
    any_padded,
    holds,
    has_inconsistent_measures,
    out_of_order,
    out_of_range,
)
from starloom.operators.joins import lookup
from starloom.operators.membership import (
    is_definite_orphan,
    not_in,
    find_orphans,
    filter_unmatched_groups,
)
from starloom.operators.numbering import number_rows, number_within, sort_evenly
from starloom.operators.stacking import (
    count_per_label,
    union_by_name,
    union_with_labels,
)
from starloom.operators.statistics import value_counts
from starloom.plans.layers.silver import (
    CUSTOMER_TIEBREAKERS,
    clean,
    cleaning_rules,
    latest_customer_first,
    product_rules,
    sales_rules,
    prepare_source_rows,
)
from starloom.schemas import (
    CATEGORIES,
    CATEGORY_TEXTS,
    CUSTOMERS,
    DELIVERIES,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATES,
    SALES_KEY,
    SALES_MEASURES,
    Tables,
)
from starloom.sources.layer import Layer
from starloom.sources.scratch import materialize

# Default lower bound for valid order dates, as yyyymmdd.
EARLIEST_ORDER_DATE = 19000101

DateBounds = tuple[int, int]

# Raw categorical columns, each expected to contain a small set of codes.
CODE_COLUMNS = {
    CUSTOMERS: ["cst_gndr", "cst_marital_status"],
    PRODUCTS: ["prd_line"],
    DEMOGRAPHICS: ["gen"],
    LOCATIONS: ["cntry"],
    CATEGORIES: CATEGORY_TEXTS,
}

# Each foreign key as (table, column, parent table, parent column).
FOREIGN_KEYS = {
    "profile_sales_product_ref": (SALES, "sls_prd_key", PRODUCTS, "prd_key"),
    "profile_sales_customer_ref": (SALES, "sls_cust_id", CUSTOMERS, "cst_id"),
    "profile_demographic_ref": (DEMOGRAPHICS, "cid", CUSTOMERS, "cst_key"),
    "profile_location_ref": (LOCATIONS, "cid", CUSTOMERS, "cst_key"),
}


def customer_versions(bronze: Tables) -> DataFrame:
    """Return every raw customer record with its rank per customer ID and deduplication status."""
    raw_df = bronze[CUSTOMERS]
    keyed_df = raw_df.filter(isnotnull("cst_id"))
    sort_order = latest_customer_first() + ascending(*CUSTOMER_TIEBREAKERS)
    ranked_df = number_within(keyed_df, ["cst_id"], sort_order, "row_num")
    rank = col("row_num")
    dedup_status = (
        when(rank == 1, "kept").when(rank > 1, "superseded").otherwise("keyless")
    )
    return union_by_name([ranked_df, raw_df.filter(isnull("cst_id"))]).withColumn(
        "fate", dedup_status
    )


def repeated_ids(bronze: Tables) -> DataFrame:
    """Find null or duplicate customer and product IDs; ``distinct_rows`` is 1 for exact duplicates."""

    def find_null_or_duplicate_keys(table: str, key: str) -> DataFrame:
        distinct_rows_df = value_counts(bronze[table], *bronze[table].columns)
        key_counts_df = distinct_rows_df.groupBy(col(key).alias("key_value")).agg(
            F.sum("row_count").alias("row_count"), count("*").alias("distinct_rows")
        )
        return key_counts_df.filter(isnull("key_value") | (col("row_count") > 1))

    results = {
        "profile_customer_key": find_null_or_duplicate_keys(CUSTOMERS, "cst_id"),
        "profile_product_key": find_null_or_duplicate_keys(PRODUCTS, "prd_id"),
    }
    return union_with_labels("check_name", results)


def padded_values(bronze: Tables) -> DataFrame:
    """Count untrimmed names, order numbers and categories, as well as missing order numbers."""
    checks = {
        "profile_first_name": (CUSTOMERS, "cst_firstname", any_padded("cst_firstname")),
        "profile_last_name": (CUSTOMERS, "cst_lastname", any_padded("cst_lastname")),
        "profile_order_number": (SALES, "sls_ord_num", is_invalid_order_number()),
        "profile_category_spaces": (CATEGORIES, "cat", any_padded(*CATEGORY_TEXTS)),
    }
    results = {
        check_name: bronze[table]
        .filter(is_invalid)
        .select(col(reported_column).alias("raw_value"))
        for check_name, (table, reported_column, is_invalid) in checks.items()
    }
    return value_counts(
        union_with_labels("check_name", results), "check_name", "raw_value"
    )


def code_spellings(bronze: Tables, today: date) -> DataFrame:
    """Return each distinct raw code with its standardized value, row count and sort position."""
    mapping_dfs = []
    for table, columns in CODE_COLUMNS.items():
        rules = cleaning_rules(table, today)
        mapping_structs = [
            struct(
                lit(column).alias("column_name"),
                col(column).alias("raw_value"),
                rules.get(column, col(column)).alias("standard_value"),
            )
            for column in columns
        ]
        combinations_df = value_counts(bronze[table], *columns)
        mapping_dfs.append(
            combinations_df.select(inline(array(*mapping_structs)), "row_count")
        )
    grouped = union_by_name(mapping_dfs).groupBy(
        "column_name", "raw_value", "standard_value"
    )
    code_counts_df = materialize(grouped.agg(F.sum("row_count").alias("row_count")))
    return number_within(
        code_counts_df, ["column_name"], ascending("raw_value"), "sort_position"
    )


def default_date_bounds(today: date) -> DateBounds:
    """Return the default inclusive bounds for valid order dates, as yyyymmdd."""
    return EARLIEST_ORDER_DATE, int(f"{today:%Y%m%d}")


def product_versions(
    bronze: Tables, keys: DataFrame | None = None, last_ties: Sequence[str] = ()
) -> DataFrame:
    """Return raw products with data quality flags and the end date computed for silver.

    If given, ``keys`` filters by product key and must have one column, with any number of rows.
    ``last_ties`` lists the final tiebreaker columns; see ``prepare_source_rows``.
    """
    raw_df = bronze[PRODUCTS]
    selected_df = (
        raw_df
        if keys is None
        else lookup(raw_df, keys.toDF("prd_key"), ["prd_key"], "semi")
    )
    validity_columns = ["prd_start_dt", "prd_end_dt"]
    return prepare_source_rows(PRODUCTS, selected_df, last_ties).withColumns(
        {
            "bad_cost": any_missing("prd_cost") | out_of_range("prd_cost", low=0),
            "bad_dates": any_missing(*validity_columns)
            | out_of_order(*validity_columns),
        }
    )


def unlinked_products(bronze: Tables) -> DataFrame:
    """Find raw products with no matching sales line or no matching ERP category."""
    rules = product_rules()
    checks = {
        "never_sold": (rules["prd_key"], bronze[SALES].select("sls_prd_key")),
        "unknown_category": (rules["cat_id"], bronze[CATEGORIES].select("id")),
    }
    results = {}
    for check_name, (join_key, reference_df) in checks.items():
        reference_keys_df = materialize(reference_df.distinct())
        products_df = bronze[PRODUCTS].select(
            "prd_id", "prd_key", join_key.alias("lookup_key")
        )
        is_definite = is_definite_orphan("lookup_key", reference_keys_df)
        results[check_name] = find_orphans(
            products_df, "lookup_key", reference_keys_df
        ).withColumn("certain", is_definite)
    return union_with_labels("check_name", results)


def unmatched_keys(bronze: Tables, today: date) -> DataFrame:
    """Find foreign key values with no parent after cleaning.

    ``certain`` distinguishes definite orphans from those that nulls make inconclusive.
    """
    silver = clean(bronze, today)
    results = {}
    for check_name, (table, key, parent_table, parent_key) in FOREIGN_KEYS.items():
        parent_df = silver[parent_table].select(col(parent_key).alias(key))
        unmatched_df = filter_unmatched_groups(
            value_counts(silver[table], key), key, parent_df
        )
        results[check_name] = unmatched_df.select(
            col(key).cast("string").alias("key_value"),
            "row_count",
            is_definite_orphan(key, parent_df).alias("certain"),
        )
    return union_with_labels("check_name", results)


def find_orphan_rows(bronze: Tables, today: date, tables: Collection[str]) -> DataFrame:
    """Return the definite orphan rows of the given raw tables, with normalized foreign keys."""
    silver = clean(bronze, today)
    results = {}
    for check_name, (table, key, parent_table, parent_key) in FOREIGN_KEYS.items():
        if table in tables:
            normalized_key = cleaning_rules(table, today).get(key, col(key))
            parent_df = silver[parent_table].select(parent_key)
            results[check_name] = not_in(
                bronze[table].withColumn(key, normalized_key), key, parent_df
            )
    return union_with_labels("check_name", results)


def suspect_order_dates(bronze: Tables, bounds: DateBounds) -> DataFrame:
    """Find sales lines with an invalid integer order date.

    Flags dates that are non-positive, malformed, out of bounds or after the ship or due date.
    """
    order_date, ship_date, due_date = SALES_DATES
    checks = {
        "nonpositive": col(order_date) <= 0,
        "wrong_length": ~has_eight_characters(order_date),
        "out_of_range": out_of_range(order_date, *bounds),
        "misordered": out_of_order(order_date, ship_date, due_date),
    }
    invalid_df = bronze[SALES].filter(any_of(checks.values()))
    flags = [
        holds(is_invalid).alias(check_name) for check_name, is_invalid in checks.items()
    ]
    return invalid_df.select(
        *SALES_KEY,
        nullifzero(order_date).alias(order_date),
        ship_date,
        due_date,
        *flags,
    )


def inconsistent_measures(bronze: Tables) -> DataFrame:
    """Return inconsistent combinations of raw amount, quantity and price, numbered in sort order."""
    inconsistent_df = value_counts(
        bronze[SALES].filter(has_inconsistent_measures(*SALES_MEASURES)),
        *SALES_MEASURES,
    )
    numbered_df = number_rows(
        inconsistent_df, ascending(*SALES_MEASURES), "sort_position"
    )
    return numbered_df.select(*inconsistent_df.columns, "sort_position")


def repair_preview(bronze: Tables) -> DataFrame:
    """Return the old and new amount and price where the amount needs repair, sorted by new amount."""
    rules = sales_rules()
    needs_repair_df = bronze[SALES].filter(
        amount_needs_repair(*map(col, SALES_MEASURES))
    )
    comparison_df = needs_repair_df.select(
        *SALES_KEY,
        col("sls_sales").alias("old_sls_sales"),
        "sls_quantity",
        col("sls_price").alias("old_sls_price"),
        rules["sls_sales"].alias("sls_sales"),
        rules["sls_price"].alias("sls_price"),
    )
    return sort_evenly(comparison_df, ascending("sls_sales"))


def birthdate_extremes(bronze: Tables, today: date) -> DataFrame:
    """Return the earliest, latest and all future raw birth dates with their row counts."""
    birthdate_counts_df = value_counts(
        bronze[DEMOGRAPHICS].filter(isnotnull("bdate")), "bdate"
    )
    results = {
        "earliest": birthdate_counts_df.orderBy("bdate").limit(1),
        "latest": birthdate_counts_df.orderBy(desc("bdate")).limit(1),
        "future": birthdate_counts_df.filter(out_of_range("bdate", high=today)),
    }
    return union_with_labels("kind", results)


def is_invalid_order_number() -> Column:
    """Check whether a sales line's order number is missing or has leading or trailing spaces."""
    return any_missing("sls_ord_num") | any_padded("sls_ord_num")


def profile_delivery(
    bronze: Tables,
    delivery_tables: Tables,
    product_keys: DataFrame,
    today: date,
    bounds: DateBounds | None = None,
) -> DataFrame:
    """Profile the given products' validity periods and out-of-bounds order dates before a merge.

    End dates are recomputed across both extracted and delivered product versions.
    On ties, extracted versions sort first.
    """
    sources = {
        PRODUCTS: bronze[PRODUCTS],
        DELIVERIES[PRODUCTS]: delivery_tables[PRODUCTS],
    }
    versions_df = union_with_labels("source_table", sources)
    versions_df = versions_df.withColumn(
        "is_delivered", col("source_table") != PRODUCTS
    )
    validity_df = product_versions(
        {PRODUCTS: versions_df}, product_keys, ["is_delivered"]
    )
    out_of_bounds_df = delivery_tables[SALES].filter(
        out_of_range("sls_order_dt", *(bounds or default_date_bounds(today)))
    )
    results = {
        "product_validity": validity_df.select(
            "source_table",
            "prd_id",
            "prd_key",
            "prd_start_dt",
            "prd_end_dt",
            "recomputed_end_dt",
        ),
        "date_bounds": out_of_bounds_df.select(
            lit(DELIVERIES[SALES]).alias("source_table"), *SALES_KEY, "sls_order_dt"
        ),
    }
    return union_with_labels("check_name", results)


def profile_bronze(
    audit: Layer,
    bronze: Tables,
    today: date,
    product_keys: DataFrame | None = None,
    bounds: DateBounds | None = None,
) -> DataFrame:
    """Write the eleven standard profiles as audit tables and return their row counts."""
    profilers: dict[str, Callable[[Tables], DataFrame]] = {
        "customer_dedup_audit": customer_versions,
        "profile_keys": repeated_ids,
        "profile_padding": padded_values,
        "profile_code_values": partial(code_spellings, today=today),
        "profile_products": partial(product_versions, keys=product_keys),
        "profile_product_refs": unlinked_products,
        "profile_unmatched_keys": partial(unmatched_keys, today=today),
        "profile_order_dates": partial(
            suspect_order_dates, bounds=bounds or default_date_bounds(today)
        ),
        "profile_measures": inconsistent_measures,
        "profile_measure_repair": repair_preview,
        "profile_birthdates": partial(birthdate_extremes, today=today),
    }
    bronze_snapshot = dict(bronze)
    with audit.change() as draft:

        def write_profile(name: str) -> None:
            draft.replace(name, profilers[name](bronze_snapshot))

        run_concurrently(
            audit.spark, [partial(write_profile, name) for name in profilers]
        )
    profile_rows_df = union_with_labels(
        "profile_name", {name: draft.read(name).select() for name in profilers}
    )
    return count_per_label(
        profile_rows_df, "profile_name", list(profilers), "result_rows"
    )
