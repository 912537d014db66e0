"""Declarative definitions and a runner for the 34 silver data quality checks."""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import Literal, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from starloom.concurrency import run_concurrently
from starloom.errors import DataQualityError
from starloom.functions.cleansing import UNKNOWN, AliasMap
from starloom.functions.predicates import (
    any_blank,
    any_missing,
    any_padded,
    measures_unusable,
    out_of_order,
    out_of_range,
)
from starloom.operators.checks import check_domain, check_key, check_overlap
from starloom.operators.membership import is_definite_orphan, flag_orphans, find_orphans
from starloom.operators.stacking import count_per_label, union_with_labels
from starloom.plans.layers.silver import (
    COUNTRIES,
    CRM_GENDERS,
    ERP_GENDERS,
    MARITAL_STATUSES,
    PRODUCT_LINES,
)
from starloom.schemas import (
    CATEGORIES,
    CATEGORY_TEXTS,
    CUSTOMERS,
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

T = TypeVar("T")

FINDINGS = "silver_findings"
EARLIEST_PLAUSIBLE_DAY = date(1900, 1, 1)


@dataclass(frozen=True)
class RowCheck:
    """Finds the rows for which ``test``, applied to ``columns``, is true."""

    table: str
    test: Callable[..., Column]
    columns: Sequence[str]

    def violations(self, silver: Tables) -> DataFrame:
        return silver[self.table].filter(self.test(*self.columns))


@dataclass(frozen=True)
class OrphanCheck:
    """Finds rows with no matching key in the parent table, reported as rows, keys or a count."""

    table: str
    key: str
    parent: str
    parent_key: str
    shows: Literal["rows", "keys", "count"] = "rows"
    count_name: str = "orphans"

    def violations(self, silver: Tables) -> DataFrame:
        orphans = find_orphans(
            silver[self.table], self.key, silver[self.parent].select(self.parent_key)
        )
        if self.shows == "count":
            return orphans.agg(F.count("*").alias(self.count_name))
        return orphans.select(self.key) if self.shows == "keys" else orphans


@dataclass(frozen=True)
class TableCheck:
    """Finds violations by comparing the rows of a table with one another."""

    table: str
    find: Callable[[DataFrame], DataFrame]

    def violations(self, silver: Tables) -> DataFrame:
        return self.find(silver[self.table])


@dataclass(frozen=True)
class UnknownValueCheck:
    """Finds the distinct keys missing from the parent table.

    If ``null_aware``, a null parent key could match any key, so when the parent contains one,
    only a null key is reported.
    """

    table: str
    key: str
    parent: str
    parent_key: str
    null_aware: bool = False

    def violations(self, silver: Tables) -> DataFrame:
        parent_keys = silver[self.parent].select(self.parent_key)
        orphan_keys = (
            find_orphans(silver[self.table], self.key, parent_keys)
            .select(self.key)
            .distinct()
        )
        if self.null_aware:
            return orphan_keys.filter(
                isnull(self.key) | is_definite_orphan(self.key, parent_keys)
            )
        return orphan_keys


Check = RowCheck | OrphanCheck | TableCheck | UnknownValueCheck


def implausible_day(column: str, today: date) -> Column:
    """Return whether a date is null, before 1900 or in the future. The result is never null."""
    return isnull(column) | out_of_range(column, EARLIEST_PLAUSIBLE_DAY, today)


def is_invalid_range(start: str, end: str, today: date) -> Column:
    """Return whether a validity range's start date is implausible or after its end date."""
    return implausible_day(start, today) | out_of_order(start, end)


def build_silver_checks(today: date) -> dict[str, Check]:
    """Return all checks keyed by name, using ``today`` as the reference date."""

    def key_check(table: str, *columns: str) -> TableCheck:
        return TableCheck(table, partial(check_key, keys=columns))

    def domain_check(table: str, column: str, labels: AliasMap) -> TableCheck:
        return TableCheck(
            table, partial(check_domain, column=column, allowed=[*labels, UNKNOWN])
        )

    def is_open_or_invalid(start: str, end: str) -> Column:
        return isnull(end) | is_invalid_range(start, end, today)

    def has_invalid_dates(order_date: str, *later_dates: str) -> Column:
        missing_or_future = any_missing(*later_dates) | (
            greatest(*later_dates) > lit(today)
        )
        return (
            is_implausible(order_date)
            | out_of_order(order_date, *later_dates)
            | missing_or_future
        )

    is_implausible = partial(implausible_day, today=today)
    find_overlaps = partial(
        check_overlap, keys=["prd_key"], start="prd_start_dt", end="prd_end_dt"
    )
    customer_text_columns = ["cst_firstname", "cst_lastname", "cst_key"]
    unknown_category = UnknownValueCheck(PRODUCTS, "cat_id", CATEGORIES, "id")
    unknown_product = OrphanCheck(SALES, "sls_prd_key", PRODUCTS, "prd_key")
    unknown_customer = OrphanCheck(SALES, "sls_cust_id", CUSTOMERS, "cst_id")
    orphan_demographic = OrphanCheck(DEMOGRAPHICS, "cid", CUSTOMERS, "cst_key")
    orphan_location = OrphanCheck(LOCATIONS, "cid", CUSTOMERS, "cst_key")
    return {
        "dq_customer_key": key_check(CUSTOMERS, "cst_id"),
        "dq_customer_spaces": RowCheck(CUSTOMERS, any_padded, customer_text_columns),
        "dq_customer_gender": domain_check(CUSTOMERS, "cst_gndr", CRM_GENDERS),
        "dq_customer_marital": domain_check(
            CUSTOMERS, "cst_marital_status", MARITAL_STATUSES
        ),
        "dq_customer_dates": RowCheck(CUSTOMERS, is_implausible, ["cst_create_date"]),
        "dq_product_key": key_check(PRODUCTS, "prd_id"),
        "dq_product_spaces": RowCheck(PRODUCTS, any_padded, ["prd_nm", "prd_key"]),
        "dq_product_line": domain_check(PRODUCTS, "prd_line", PRODUCT_LINES),
        "dq_product_dates": RowCheck(
            PRODUCTS, is_open_or_invalid, ["prd_start_dt", "prd_end_dt"]
        ),
        "dq_product_overlap": TableCheck(PRODUCTS, find_overlaps),
        "dq_product_category": replace(unknown_category, null_aware=True),
        "dq_sales_key": key_check(SALES, *SALES_KEY),
        "dq_sales_spaces": RowCheck(SALES, any_padded, ["sls_ord_num"]),
        "dq_sales_dates": RowCheck(SALES, has_invalid_dates, SALES_DATES),
        "dq_sales_measures": RowCheck(SALES, measures_unusable, SALES_MEASURES),
        "dq_sales_product_ref": unknown_product,
        "dq_sales_customer_ref": unknown_customer,
        "dq_demographic_key": key_check(DEMOGRAPHICS, "cid"),
        "dq_demographic_spaces": RowCheck(DEMOGRAPHICS, any_padded, ["cid"]),
        "dq_demographic_gender": domain_check(DEMOGRAPHICS, "gen", ERP_GENDERS),
        "dq_demographic_dates": RowCheck(DEMOGRAPHICS, is_implausible, ["bdate"]),
        "dq_demographic_ref": orphan_demographic,
        "dq_location_key": key_check(LOCATIONS, "cid"),
        "dq_location_spaces": RowCheck(LOCATIONS, any_padded, ["cntry"]),
        "dq_location_country": domain_check(LOCATIONS, "cntry", COUNTRIES),
        "dq_location_ref": orphan_location,
        "dq_category_key": key_check(CATEGORIES, "id"),
        "dq_category_spaces": RowCheck(CATEGORIES, any_padded, CATEGORY_TEXTS),
        "dq_category_blank": RowCheck(CATEGORIES, any_blank, CATEGORY_TEXTS),
        "dq_category_ref": unknown_category,
        "dq_unmatched_demographics": replace(orphan_demographic, shows="keys"),
        "dq_unmatched_locations": replace(orphan_location, shows="keys"),
        "dq_missing_product_count": replace(
            unknown_product, shows="count", count_name="sales_missing_products"
        ),
        "dq_missing_customer_count": replace(
            unknown_customer, shows="count", count_name="sales_missing_customers"
        ),
    }


def find_violating_rows(
    table: str, checks: Mapping[str, RowCheck | OrphanCheck], silver: Tables
) -> DataFrame:
    """Run checks in one pass over a table, returning a row per failing row and ``check_name``."""
    foreign_keys, failure_flags = {}, {}
    for name, check in checks.items():
        if isinstance(check, OrphanCheck):
            flag = f"{check.key}_not_in_{check.parent}"
            foreign_keys[flag] = (
                check.key,
                silver[check.parent].select(check.parent_key),
            )
            failure_flags[name] = col(flag)
        else:
            failure_flags[name] = check.test(*check.columns)
    failed_checks = array(
        *(when(failed, name) for name, failed in failure_flags.items())
    )
    return (
        flag_orphans(silver[table], foreign_keys)
        .select(explode(failed_checks).alias("check_name"), *silver[table].columns)
        .filter(isnotnull("check_name"))
    )


def check_silver(audit: Layer, silver: Tables, today: date) -> DataFrame:
    """Run all checks, write each violation as JSON with its check name, and return the counts."""
    checks = build_silver_checks(today)
    with audit.change() as draft:
        draft.create(FINDINGS, {"check_name": "string", "finding": "string"})
        _run_grouped_checks(checks, silver, partial(draft.append, FINDINGS))
    counts = count_per_label(
        draft.read(FINDINGS), "check_name", list(checks), "violations"
    )
    return counts.withColumn("passed", col("violations") == 0)


def count_violations(silver: Tables, today: date) -> dict[str, int]:
    """Return the same violation counts as ``check_silver`` without persisting findings."""

    def count_by_check(findings: DataFrame) -> list:
        return findings.groupBy("check_name").count().collect()

    checks = build_silver_checks(today)
    counts = _run_grouped_checks(checks, silver, count_by_check)
    return dict.fromkeys(checks, 0) | {
        name: count for group in counts for name, count in group
    }


def require_passed(report: DataFrame, names: Collection[str]) -> None:
    """Raise ``DataQualityError`` if any named check failed in a ``check_silver`` report."""
    failed = report.filter(
        col("check_name").isin(list(names)) & ~col("passed")
    ).collect()
    if failed:
        raise DataQualityError(
            ", ".join(f"{row.check_name} found {row.violations}" for row in failed)
        )


def _run_grouped_checks(
    checks: Mapping[str, Check], silver: Tables, handler: Callable[[DataFrame], T]
) -> list[T]:
    """Call ``handler`` on each group's findings. A table's row and orphan checks share one pass."""
    groups: dict[tuple[str, bool], dict[str, Check]] = defaultdict(dict)
    for name, check in checks.items():
        groups[check.table, isinstance(check, RowCheck | OrphanCheck)][name] = check

    def run_group(table: str, is_row_level: bool) -> T:
        group = groups[table, is_row_level]
        if is_row_level:
            return handler(
                _serialize_findings(find_violating_rows(table, group, silver))
            )
        findings = {
            name: _serialize_findings(check.violations(silver))
            for name, check in group.items()
        }
        return handler(union_with_labels("check_name", findings))

    return run_concurrently(
        silver[CATEGORIES].sparkSession,
        [partial(run_group, *group) for group in groups],
    )


def _serialize_findings(violations: DataFrame) -> DataFrame:
    """Serialize all columns except ``check_name`` into a single JSON ``finding`` column."""
    detail_columns = [name for name in violations.columns if name != "check_name"]
    finding = to_json(struct(*detail_columns), {"ignoreNullFields": "false"})
    return violations.withColumn("finding", finding).drop(*detail_columns)
