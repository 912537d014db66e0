"""A sales load that quarantines invalid lines instead of failing or passing them downstream."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from starloom.concurrency import run_concurrently
from starloom.errors import ReconciliationError
from starloom.functions.predicates import (
    any_missing,
    measures_unusable,
    concat_true_flags,
)
from starloom.operators.membership import flag_orphans
from starloom.operators.spreading import repartition_by_size
from starloom.plans.layers.silver import first_invalid_sales_date, sales_rules
from starloom.schemas import CUSTOMERS, PRODUCTS, SALES_KEY, Tables
from starloom.sources.layer import Layer
from starloom.sources.release import Release
from starloom.sources.scratch import materialize

SCREENED = "screened_sales"

_STATUS_PARTITION_EXPR = "if(reasons = '', 'accepted', 'quarantined')"


def flag_unknown_keys(sales: DataFrame, silver: Tables) -> DataFrame:
    """Add ``unknown_product`` and ``unknown_customer``. Any product version counts as a match."""
    return flag_orphans(
        sales,
        {
            "unknown_product": ("sls_prd_key", silver[PRODUCTS].select("prd_key")),
            "unknown_customer": ("sls_cust_id", silver[CUSTOMERS].select("cst_id")),
        },
    )


def store_known_keys(silver: Tables) -> Tables:
    """Materialize the distinct keys that ``flag_unknown_keys`` reads, for reuse across calls."""
    keys = {PRODUCTS: "prd_key", CUSTOMERS: "cst_id"}
    tasks = [
        partial(materialize, silver[t].select(key).distinct())
        for t, key in keys.items()
    ]
    return dict(zip(keys, run_concurrently(silver[PRODUCTS].sparkSession, tasks)))


def with_quarantine_reasons(raw_sales: DataFrame, silver: Tables) -> DataFrame:
    """Add ``reasons``: each raw line's comma-separated validation failures, or empty if valid."""
    rules = sales_rules()
    flagged = flag_unknown_keys(raw_sales, silver).withColumns(
        {"repaired_amount": rules["sls_sales"], "repaired_price": rules["sls_price"]}
    )
    failure_flags: dict[str, Column] = {
        "missing_key": any_missing(*SALES_KEY),
        "impossible_date": first_invalid_sales_date().isNotNull(),
        "no_order_date": rules["sls_order_dt"].isNull(),
        "bad_measures": measures_unusable(
            "repaired_amount", "sls_quantity", "repaired_price"
        ),
        "unknown_product": col("unknown_product"),
        "unknown_customer": col("unknown_customer"),
    }
    return flagged.select(
        *raw_sales.columns, concat_true_flags(failure_flags).alias("reasons")
    )


def load_with_quarantine(layer: Layer, raw_sales: DataFrame, silver: Tables) -> Release:
    """Write valid lines cleaned and invalid lines raw, and publish both if row counts reconcile.

    Both are partitions of one table, so every line is validated and written in a single pass.
    """
    raw_record = when(col("reasons") != "", struct(*raw_sales.columns))
    with layer.change() as draft:

        def write_and_count() -> int:
            # Each write task sorts its rows by status, so limit the number of rows per task.
            lines = repartition_by_size(raw_sales, "sls_ord_num", "sls_order_dt")
            screened = with_quarantine_reasons(lines, silver).withColumns(
                {**sales_rules(), "raw": raw_record}
            )
            draft.create(SCREENED, dict(screened.dtypes), _STATUS_PARTITION_EXPR)
            draft.append(SCREENED, screened, regroup=False)
            return draft.read(SCREENED).count()

        input_count, output_count = run_concurrently(
            layer.spark, [raw_sales.count, write_and_count]
        )
        if output_count != input_count:
            raise ReconciliationError(
                f"{input_count} lines in, {output_count} lines out"
            )
    return draft


def read_accepted_lines(release: Release) -> DataFrame:
    """Read the cleaned lines accepted by ``load_with_quarantine``."""
    return release.read(SCREENED, ["accepted"]).drop("reasons", "raw")


def read_quarantined_lines(release: Release) -> DataFrame:
    """Read the raw lines quarantined by ``load_with_quarantine``, with their ``reasons``."""
    return release.read(SCREENED, ["quarantined"]).select("raw.*", "reasons")
