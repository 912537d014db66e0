"""Erase customers from every layer of a stored warehouse while preserving sales totals.

Tables are handled based on their columns, so quarantine tables, key maps and stored profiles are
covered like the standard tables. Unparsed rejected records and streaming state are not covered.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from starloom.concurrency import run_concurrently
from starloom.errors import ReconciliationError
from starloom.functions.aggregates import total
from starloom.functions.predicates import any_of
from starloom.operators.joins import enrich, lookup
from starloom.operators.membership import filter_unmatched_groups
from starloom.operators.stacking import union_by_name
from starloom.plans.identity.matching import normalize_customer_number
from starloom.plans.incremental.facts import remember_highest_key
from starloom.plans.incremental.merges import RAW
from starloom.plans.layers.gold import CUSTOMER
from starloom.plans.quality.silver_checks import FINDINGS
from starloom.schemas import CUSTOMERS, DIM_CUSTOMERS, SILVER
from starloom.sources.layer import Layer
from starloom.sources.release import Draft, Release
from starloom.sources.scratch import materialize, short_lived_scratch
from starloom.sources.warehouse import (
    Warehouse,
    find_changed_silver_tables,
    record_silver_revisions,
)

_AMOUNT_COLUMNS = {"sls_sales", "sales_amount"}
_BUYER_COLUMNS = {"sls_cust_id", "customer_key", "customer_id"}


@dataclass(frozen=True)
class _ErasureKeys:
    """Identifiers of the customers to erase, each a single-column DataFrame of distinct values."""

    ids: DataFrame
    loose_numbers: DataFrame
    surrogate_keys: DataFrame

    def mentions(self, columns: list[str]) -> list[tuple[Column, DataFrame]]:
        """Return a (join key, keys to erase) pair for each customer identifier in ``columns``."""
        references = {
            "cst_id": (col("cst_id"), self.ids),
            "customer_id": (col("customer_id"), self.ids),
            "sls_cust_id": (col("sls_cust_id"), self.ids),
            "customer_key": (col("customer_key"), self.surrogate_keys),
            "cst_key": (
                when(isnull("cst_id"), normalize_customer_number("cst_key")),
                self.loose_numbers,
            ),
            "cid": (normalize_customer_number("cid"), self.loose_numbers),
        }
        return [
            reference for column, reference in references.items() if column in columns
        ]


def erase_customers(warehouse: Warehouse, ids: DataFrame) -> list[str]:
    """Erase the customers listed in the single-column DataFrame ``ids``, ignoring nulls.

    Their customer rows are deleted. ERP rows and customer rows with a null id are deleted if they
    match on normalized customer number, unless a remaining customer shares that number. Sales are
    retained with their customer references set to null. Surrogate keys are not reassigned. Stored
    silver check findings are cleared until the next check run. All layers are published together.

    Older versions are then deleted with ``Warehouse.reclaim``. Returns the folders it could not
    delete; the erasure is complete only once an operator has removed them.
    """
    layers = list(warehouse.layers.values())
    with short_lived_scratch(warehouse.spark), Layer.change_together(layers) as drafts:
        bronze, silver, gold, _, audit = drafts
        synced_tables = set(SILVER) - find_changed_silver_tables(gold, silver)
        erased = _resolve_erasure_keys(ids, bronze, silver, gold)
        remember_highest_key(gold, CUSTOMER)
        tasks = [
            partial(_erase_from, d, table, erased) for d in drafts for table in d.tables
        ]
        if any(run_concurrently(warehouse.spark, tasks)):
            record_silver_revisions(gold, silver, synced_tables)
            if FINDINGS in audit.tables:
                audit.create(FINDINGS, audit.describe(FINDINGS).columns)
        else:
            gold.discard()
    warehouse.register()
    return warehouse.reclaim()


def _resolve_erasure_keys(
    ids: DataFrame, bronze: Release, silver: Release, gold: Release
) -> _ErasureKeys:
    ids = materialize(ids.toDF("cst_id").dropna().distinct())
    number = normalize_customer_number("cst_key").alias("number")
    customers = union_by_name(
        layer.read(CUSTOMERS).select("cst_id", "cst_key") for layer in (bronze, silver)
    )
    candidate_numbers = (
        lookup(customers, ids, ["cst_id"], "semi")
        .select(number)
        .filter(col("number") != "")
    )
    retained_numbers = lookup(silver.read(CUSTOMERS), ids, ["cst_id"], "anti").select(
        number
    )
    dim_rows = lookup(
        gold.read(DIM_CUSTOMERS), ids.toDF("customer_id"), ["customer_id"], "semi"
    )
    numbers_to_erase = filter_unmatched_groups(
        candidate_numbers.distinct(), "number", retained_numbers
    )
    return _ErasureKeys(
        ids, materialize(numbers_to_erase), materialize(dim_rows.select("customer_key"))
    )


def _erase_from(draft: Draft, table: str, erased: _ErasureKeys) -> bool:
    """Rewrite a table if it references an erased customer, and return whether it was rewritten."""
    df = flagged = draft.read(table)
    flags = []
    for index, (key_expr, erased_values) in enumerate(erased.mentions(df.columns)):
        join_key = f"_mention_{index}"
        flag_col = f"_is_erased_{index}"
        lookup_df = erased_values.toDF(join_key).withColumn(flag_col, lit(True))
        flagged = enrich(flagged.withColumn(join_key, key_expr), (lookup_df, join_key))
        flags.append(isnotnull(flag_col))
    if not flags or flagged.filter(any_of(flags)).isEmpty():
        return False

    amount_cols = _AMOUNT_COLUMNS.intersection(df.columns)
    if not amount_cols:
        draft.rewrite(table, flagged.filter(~any_of(flags)))
        return True
    masked_cols = {
        n: when(~any_of(flags), col(n)) for n in _BUYER_COLUMNS.intersection(df.columns)
    }
    if RAW in df.columns:
        masked_cols[RAW] = col(RAW).withField("sls_cust_id", masked_cols["sls_cust_id"])
    draft.rewrite(table, flagged.withColumns(masked_cols))
    control_totals = count("*"), *map(total, amount_cols)
    before, after = (
        tuple(snapshot.agg(*control_totals).first())
        for snapshot in (df, draft.read(table))
    )
    if before != after:
        raise ReconciliationError(
            f"the rows and amount of {table} went from {before} to {after}"
        )
    return True
