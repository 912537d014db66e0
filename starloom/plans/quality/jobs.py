"""Data quality and audit jobs for the silver and gold tables built from raw data in ``data_dir``.

Jobs that persist results write to the warehouse at ``output_dir``, or to scratch space if unset.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from starloom.functions.predicates import holds, concat_true_flags
from starloom.operators.filtering import where_computed
from starloom.operators.stacking import union_with_labels
from starloom.plans.layers import gold
from starloom.plans.layers.silver import clean, read_silver
from starloom.plans.quality import audits, gold_checks, plausibility, quarantine
from starloom.plans.quality.silver_checks import (
    Check,
    RowCheck,
    is_invalid_range,
    check_silver,
    find_violating_rows,
    build_silver_checks,
)
from starloom.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DELIVERIES,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    RECEIVED_AT,
    SALES,
)
from starloom.sources.scratch import materialize
from starloom.sources.tables import TODAY, LazyTables, read_bronze, read_table
from starloom.sources.warehouse import Warehouse

# The column used to identify a row of each table in check results.
_ROW_KEYS = {
    CUSTOMERS: "cst_id",
    PRODUCTS: "prd_id",
    SALES: "sls_ord_num",
    DEMOGRAPHICS: "cid",
    LOCATIONS: "cid",
    CATEGORIES: "id",
}


def silver_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Run all 34 silver checks, persist their findings, and return violation counts per check."""
    silver = read_silver(spark, data_dir, today)

    def load_table(table: str) -> DataFrame:
        # Cleaning these two needs a shuffle and many checks reuse them; the rest are projections.
        return (
            materialize(silver[table])
            if table in (CUSTOMERS, PRODUCTS)
            else silver[table]
        )

    return check_silver(
        Warehouse(spark, output_dir).audit, LazyTables(silver, load_table), today
    )


def dq_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the five master tables."""
    entities = ["customer", "product", "demographic", "location", "category"]
    violations = _run_checks(
        spark, data_dir, [f"dq_{entity}_key" for entity in entities]
    )
    normalized = {
        name: df.select(df[0].cast("string").alias("key_value"), "duplicate_count")
        for name, df in violations.items()
    }
    return union_with_labels("check_name", normalized)


def dq_sales_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete and duplicate composite keys (order number, product) in the sales lines."""
    return _run_check(spark, data_dir, "dq_sales_key")


def dq_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with untrimmed text and categories with blank text, listing the failing columns."""
    checks = build_silver_checks(TODAY)
    names = [name for name in checks if name.endswith(("_spaces", "_blank"))]
    results = {}
    for name, df in _run_checks(spark, data_dir, names).items():
        check = checks[name]
        bad_columns = concat_true_flags(
            {column: check.test(column) for column in check.columns}
        )
        key = col(_ROW_KEYS[check.table]).cast("string")
        results[name] = df.select(
            key.alias("row_key"), bad_columns.alias("bad_columns")
        )
    return union_with_labels("check_name", results)


def dq_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values outside the allowed set of each standardized column."""
    names = [
        "dq_customer_gender",
        "dq_customer_marital",
        "dq_product_line",
        "dq_demographic_gender",
        "dq_location_country",
    ]
    violations = _run_checks(spark, data_dir, names)
    renamed = {
        name: df.toDF("bad_value", "row_count") for name, df in violations.items()
    }
    return union_with_labels("check_name", renamed)


def dq_person_dates(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find creation dates and birth dates that are missing, too early or in the future."""
    violations = _run_checks(
        spark, data_dir, ["dq_customer_dates", "dq_demographic_dates"], today
    )
    column_mapping = {
        "cst_key": "customer_number",
        "cid": "customer_number",
        "cst_create_date": "checked_date",
        "bdate": "checked_date",
    }
    renamed = {
        name: df.withColumnsRenamed(column_mapping) for name, df in violations.items()
    }
    date_col = col("checked_date")
    reason = when(date_col.isNull(), "missing").when(date_col > lit(today), "future")
    return union_with_labels("check_name", renamed).select(
        "check_name",
        "cst_id",
        "customer_number",
        date_col,
        reason.otherwise("too_early").alias("fault"),
    )


def dq_product_dates(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find open-ended or invalid product version ranges; ``only_open_end`` flags harmless ones."""
    is_invalid = holds(is_invalid_range("prd_start_dt", "prd_end_dt", today))
    versions = _run_check(spark, data_dir, "dq_product_dates", today)
    return versions.withColumn("only_open_end", ~is_invalid)


def dq_product_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product versions that overlap the previous version of the same product number."""
    return _run_check(spark, data_dir, "dq_product_overlap")


def dq_category_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product category ids missing from the ERP, using the standard and null-aware checks."""
    violations = _run_checks(
        spark, data_dir, ["dq_category_ref", "dq_product_category"]
    )
    return union_with_labels("check_name", violations)


def dq_sales_dates(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find sales lines with missing, out-of-order or implausible dates."""
    return _run_check(spark, data_dir, "dq_sales_dates", today)


def dq_sales_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales lines whose amount, quantity or price is still invalid after cleansing."""
    return _run_check(spark, data_dir, "dq_sales_measures")


def dq_sales_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales lines that reference an unknown product or customer."""
    checks = build_silver_checks(TODAY)
    ref_checks = {
        name: checks[name] for name in ("dq_sales_product_ref", "dq_sales_customer_ref")
    }
    return find_violating_rows(SALES, ref_checks, read_silver(spark, data_dir))


def dq_erp_orphans(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find demographic and location rows with no matching CRM customer."""
    violations = _run_checks(
        spark, data_dir, ["dq_demographic_ref", "dq_location_ref"], today
    )
    return union_with_labels("check_name", violations)


def dq_order_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines have conflicting customers or order dates."""
    return plausibility.find_inconsistent_orders(read_silver(spark, data_dir)[SALES])


def dq_sales_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales lines ordered before their product or customer existed."""
    bronze = read_bronze(spark, data_dir)
    silver = clean(bronze, TODAY)
    return plausibility.find_premature_sales(
        silver[SALES], silver[PRODUCTS], bronze[CUSTOMERS]
    )


def dq_daily_volume(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compare daily sales line counts with a baseline to detect missing or duplicated extracts."""
    return plausibility.check_daily_volumes(read_silver(spark, data_dir)[SALES], today)


def gold_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that fan out in the customer dimension because of duplicate ERP ids."""
    return gold_checks.customer_fanout(read_silver(spark, data_dir))


def gold_gender_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how CRM and ERP gender values resolve to the gender in the customer dimension."""
    return gold_checks.gender_sources(read_silver(spark, data_dir))


def gold_fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with no matching customer, including their product attributes."""
    return gold_checks.sales_without_customer(read_silver(spark, data_dir))


def gold_product_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate product numbers in the dimension and how much they overstate sales."""
    silver = read_silver(spark, data_dir)
    return gold_checks.product_fanout(gold.product_attributes(silver), silver[SALES])


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly sales row counts and amounts across bronze, silver and gold."""
    bronze = read_bronze(spark, data_dir)
    return audits.reconcile_layers(bronze[SALES], clean(bronze, TODAY))


def cleansing_impact(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Count the values that cleansing fills, nulls out or rewrites in each raw column."""
    return audits.cleansing_impact(read_bronze(spark, data_dir), today)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales lines priced at over five times, or under a fifth of, their product's median."""
    return audits.price_outliers(read_silver(spark, data_dir)[SALES])


def sales_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid sales lines from the extract and deliveries, and return the quarantined lines."""
    sources = {
        name: read_table(spark, data_dir, name) for name in (SALES, DELIVERIES[SALES])
    }
    lines = union_with_labels("source_table", sources).drop(RECEIVED_AT)
    layer = Warehouse(spark, output_dir).silver
    release = quarantine.load_with_quarantine(
        layer, lines, read_silver(spark, data_dir)
    )
    return quarantine.read_quarantined_lines(release)


def _run_checks(
    spark: SparkSession, data_dir: str, names: list[str], today: date = TODAY
) -> dict[str, DataFrame]:
    checks = build_silver_checks(today)
    silver = read_silver(spark, data_dir, today)

    def find_violations(check: Check) -> DataFrame:
        # Sales are cleaned on read, so filters on them cannot be pushed down to the scan.
        if isinstance(check, RowCheck) and check.table == SALES:
            return where_computed(silver[SALES], check.test(*check.columns))
        return check.violations(silver)

    return {name: find_violations(checks[name]) for name in names}


def _run_check(
    spark: SparkSession, data_dir: str, name: str, today: date = TODAY
) -> DataFrame:
    return _run_checks(spark, data_dir, [name], today)[name]
