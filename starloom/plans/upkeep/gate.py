"""Data quality gate that merges each delivery into a silver draft and checks it before publishing."""

import json
import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays

from starloom.concurrency import run_concurrently
from starloom.plans.incremental.merges import make_mergeable, merge_batch
from starloom.plans.layers.bronze import read_stored_bronze
from starloom.plans.layers.silver import read_stored_silver
from starloom.plans.quality.silver_checks import count_violations, build_silver_checks
from starloom.schemas import DELIVERIES, INPUTS, RECEIVED_AT, SILVER
from starloom.sources.release import Draft, Release
from starloom.sources.tables import create_label_table
from starloom.sources.warehouse import Warehouse

REFERENTIAL_CHECKS = (
    "dq_sales_customer_ref",
    "dq_sales_product_ref",
    "dq_category_ref",
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GateDecision:
    """Violation counts per check before and after a delivery, and the checks that blocked it."""

    before: dict[str, int]
    after: dict[str, int]
    blocked_by: list[str]

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the decision as a DataFrame with one row per check."""
        check_names = list(self.before)
        count_arrays = {
            f"violations_{state}": lit([counts[name] for name in check_names]).cast(
                "array<bigint>"
            )
            for state, counts in {"before": self.before, "after": self.after}.items()
        }
        check = col("check_name")
        return create_label_table(spark, "check_name", check_names).select(
            check,
            *(
                map_from_arrays(lit(check_names), values)[check].alias(n)
                for n, values in count_arrays.items()
            ),
            check.isin(self.blocked_by).alias("blocks"),
            lit("held" if self.blocked_by else "published").alias("status"),
        )


def held_table_name(table: str) -> str:
    """Return the name of the audit table that stores a silver table's held deliveries."""
    return f"{table}_held"


def validate_and_merge_delivery(
    warehouse: Warehouse,
    table: str,
    delivery: DataFrame,
    load_time: datetime,
    delivery_id: str,
    blocking: Collection[str] = REFERENTIAL_CHECKS,
) -> GateDecision:
    """Merge a delivery into silver unless it increases the violations of a ``blocking`` check.

    The same files that were validated are published. A held delivery leaves silver unchanged. It
    is stored once in an audit table, with its id and the checks that blocked it, until a delivery
    with the same id passes.
    """
    today = load_time.date()
    if unknown := set(blocking) - set(build_silver_checks(today)):
        raise ValueError(f"no such checks: {', '.join(sorted(unknown))}")
    with warehouse.audit.change() as audit, warehouse.silver.change() as candidate:

        def merge_and_count() -> dict[str, int]:
            make_mergeable(
                candidate,
                table,
                read_stored_bronze(warehouse.bronze.current()),
                load_time,
            )
            merge_batch(candidate, table, delivery, load_time, delivery_id)
            return count_violations(read_stored_silver(candidate), today)

        get_baseline = partial(
            _get_published_violation_counts, audit, candidate.base, today
        )
        before, after = run_concurrently(
            warehouse.spark, [get_baseline, merge_and_count]
        )
        blocked_by = [
            name for name in before if name in blocking and after[name] > before[name]
        ]
        if blocked_by:
            log.warning("delivery %s is held by %s", delivery_id, ", ".join(blocked_by))
            candidate.discard()
            _hold_delivery(
                audit, held_table_name(table), delivery, delivery_id, blocked_by
            )
        else:
            _remove_held_delivery(audit, held_table_name(table), delivery_id)
        audit.notes["gate.state"] = _silver_cache_key(candidate, today)
        audit.notes["gate.violations"] = json.dumps(before if blocked_by else after)
    return GateDecision(before, after, blocked_by)


def retry_held_deliveries(
    warehouse: Warehouse,
    load_time: datetime,
    blocking: Collection[str] = REFERENTIAL_CHECKS,
) -> dict[tuple[str, str], GateDecision]:
    """Retry every held delivery and return the decisions, keyed by table and delivery id.

    Customers and products are retried before the sales that may reference them, each in arrival
    order. Deliveries that pass are no longer held. An interrupted run is safe to rerun.
    """
    audit, decisions = warehouse.audit.current(), {}
    for table, source in DELIVERIES.items():
        if held_table_name(table) not in audit.tables:
            continue
        held_df = audit.read(held_table_name(table))
        arrivals = held_df.groupBy("delivery_id").agg(
            F.min(RECEIVED_AT).alias(RECEIVED_AT)
        )
        for delivery_id, _ in arrivals.orderBy(RECEIVED_AT, "delivery_id").collect():
            delivery = held_df.filter(col("delivery_id") == delivery_id).select(
                *INPUTS[source]
            )
            decision = validate_and_merge_delivery(
                warehouse, table, delivery, load_time, delivery_id, blocking
            )
            decisions[table, delivery_id] = decision
    return decisions


def _get_published_violation_counts(
    audit: Release, silver: Release, today: date
) -> dict[str, int]:
    """Return the cached violation counts, or recompute them if silver or the date has changed."""
    if audit.notes.get("gate.state") == _silver_cache_key(silver, today):
        return json.loads(audit.notes["gate.violations"])
    return count_violations(read_stored_silver(silver), today)


def _silver_cache_key(silver: Release, today: date) -> str:
    return f"{today} {[silver.describe(table).revision for table in SILVER]}"


def _hold_delivery(
    audit: Draft,
    held_table: str,
    df: DataFrame,
    delivery_id: str,
    blocked_by: list[str],
) -> None:
    audit_cols = {
        "delivery_id": lit(delivery_id),
        "blocked_by": lit(",".join(blocked_by)),
    }
    audit.declare(held_table, dict(df.withColumns(audit_cols).dtypes))
    if not _is_held(audit, held_table, delivery_id):
        audit.append(held_table, df.withColumns(audit_cols))


def _remove_held_delivery(audit: Draft, held_table: str, delivery_id: str) -> None:
    if held_table in audit.tables and _is_held(audit, held_table, delivery_id):
        audit.rewrite(
            held_table, audit.read(held_table).filter(col("delivery_id") != delivery_id)
        )


def _is_held(audit: Release, held_table: str, delivery_id: str) -> bool:
    return (
        not audit.read(held_table).filter(col("delivery_id") == delivery_id).isEmpty()
    )
