"""Row-level lineage from each fact row to its source CSV records.

Bronze stores each record's file name and line number. The silver and gold transformations are
reapplied to bronze with those two columns propagated.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from starloom.errors import SnapshotMismatchError, ReconciliationError
from starloom.functions.aggregates import total
from starloom.operators.joins import enrich
from starloom.plans.layers.gold import (
    SALES_COLUMN_MAPPING,
    join_customer_sources,
    join_product_sources,
)
from starloom.plans.layers.silver import cleaning_rules, prepare_source_rows
from starloom.schemas import (
    CATEGORIES,
    CLEANED,
    CUSTOMERS,
    DEMOGRAPHICS,
    FACT_SALES,
    LINEAGE,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starloom.sources.release import Release
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse, find_stale_gold_tables

FACT_LINEAGE = "fact_lineage"

# Lineage column prefix for each source table.
_LINEAGE_PREFIXES = {
    SALES: "sales",
    PRODUCTS: "product",
    CATEGORIES: "category",
    CUSTOMERS: "customer",
    DEMOGRAPHICS: "demographic",
    LOCATIONS: "location",
}


def store_lineage(warehouse: Warehouse, today: date) -> DataFrame:
    """Write one lineage row per published fact row to the audit layer, and return the result.

    The warehouse must be unchanged since its last build: merged deliveries have no source CSV record.
    """
    bronze = warehouse.bronze.current()
    silver = warehouse.silver.current()
    gold = warehouse.gold.current()
    refreshed_at = silver.notes.get("load_time")
    was_merged = any(
        metadata.keyed_by
        for name, metadata in silver.tables.items()
        if name in _LINEAGE_PREFIXES
    )
    was_reloaded = refreshed_at not in (None, bronze.notes.get("load_id"))
    if was_merged or was_reloaded or find_stale_gold_tables(gold, silver):
        raise SnapshotMismatchError(
            "the published fact does not stem from the current bronze alone"
        )
    # If the refresh was rejected, the published fact table is empty.
    lineage = build_sales_lineage(bronze, today).filter(lit(refreshed_at is not None))
    with warehouse.audit.change() as draft:
        draft.replace(FACT_LINEAGE, lineage)
        lineage_totals, fact_totals = (
            tuple(df.agg(count("*"), total("sales_amount")).first())
            for df in (draft.read(FACT_LINEAGE), gold.read(FACT_SALES))
        )
        if lineage_totals != fact_totals:
            raise ReconciliationError(
                f"rows and amount: {lineage_totals} were traced, {fact_totals} published"
            )
    return draft.read(FACT_LINEAGE)


def build_sales_lineage(bronze: Release, today: date) -> DataFrame:
    """Rebuild fact rows from bronze, each with the file and line number of its six source records."""
    silver = {
        table: _clean_with_lineage(table, bronze.read(table), today)
        for table in _LINEAGE_PREFIXES
    }
    products = join_product_sources(silver).selectExpr(
        "prd_key AS sls_prd_key",
        "prd_key AS product_number",
        *_lineage_column_names(PRODUCTS, CATEGORIES),
    )
    customers = join_customer_sources(silver).selectExpr(
        "cst_id AS sls_cust_id",
        "cst_id AS customer_id",
        "cntry AS country",
        *_lineage_column_names(CUSTOMERS, DEMOGRAPHICS, LOCATIONS),
    )
    lookups = ((materialize(df), df.columns[0]) for df in (products, customers))
    facts = enrich(silver[SALES], *lookups).withColumnsRenamed(SALES_COLUMN_MAPPING)
    fact_cols = [
        "order_number",
        "sales_amount",
        "product_number",
        "customer_id",
        "country",
    ]
    return facts.select(*fact_cols, *_lineage_column_names(*_LINEAGE_PREFIXES))


def _clean_with_lineage(table: str, raw_df: DataFrame, today: date) -> DataFrame:
    cleaned = prepare_source_rows(table, raw_df, list(LINEAGE)).withColumns(
        cleaning_rules(table, today)
    )
    return cleaned.select(*CLEANED[table], *LINEAGE).toDF(
        *CLEANED[table], *_lineage_column_names(table)
    )


def _lineage_column_names(*tables: str) -> list[str]:
    return [
        f"{_LINEAGE_PREFIXES[table]}_{suffix}"
        for table in tables
        for suffix in ("file", "line_no")
    ]
