"""Streaming loads for bronze, silver and gold. Each processes all available data and can be rerun.

No load sets a watermark, so corrections and duplicates are handled however late they arrive.
Adaptive query execution is disabled in a stateful stream's session, so its micro-batches are
materialized once and processed in the layer's session.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    datediff,
    isnotnull,
    isnull,
    lit,
    struct,
)

from starloom.concurrency import run_concurrently
from starloom.functions.aggregates import total
from starloom.functions.dates import truncate_to_hour
from starloom.functions.ordering import most_preferred
from starloom.functions.predicates import all_of, any_missing, measures_unusable
from starloom.operators.joins import lookup
from starloom.operators.stacking import union_by_name
from starloom.plans.incremental.merges import as_extracted, declare_table, merge_batch
from starloom.plans.layers.bronze import (
    REJECTED_RECORDS,
    validate_records,
    parse_records,
)
from starloom.plans.layers.gold import lookup_surrogate_keys
from starloom.plans.layers.silver import (
    clean_table,
    customer_rules,
    first_invalid_sales_date,
    latest_customer_first,
    sales_rules,
    with_load_time,
)
from starloom.plans.quality.quarantine import flag_unknown_keys, store_known_keys
from starloom.schemas import (
    BRONZE,
    CUSTOMERS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    GOLD,
    RECEIVED_AT,
    SALES,
    SALES_DATES,
    SALES_KEY,
    SALES_MEASURES,
    SILVER,
    Tables,
)
from starloom.sources.layer import Layer
from starloom.sources.release import Draft
from starloom.sources.scratch import materialize
from starloom.streaming.runner import process_available

CURRENT_CUSTOMERS = "current_customers"
DAILY_SALES = "daily_sales"
HOURLY_FAULTS = "hourly_faults"
MISDATED_SALES = "misdated_sales"

# A sales line is late if it arrives more than this many days after its order date.
_ON_TIME_DAYS = 3


def ingest_records(records: DataFrame, layer: Layer) -> None:
    """Append valid CSV records to their bronze tables and quarantine invalid ones."""

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        validated_df = materialize(batch_df)
        valid_df = validated_df.filter(isnull("reason"))

        def append_valid(table: str) -> None:
            draft.append(table, parse_records(valid_df, table))

        append_rejected = partial(
            draft.append, REJECTED_RECORDS, validated_df.filter(isnotnull("reason"))
        )
        run_concurrently(
            layer.spark,
            [append_rejected, *(partial(append_valid, table) for table in BRONZE)],
        )

    process_available(validate_records(records), layer, "ingest_records", write_batch)


def clean_sales_once(lines: DataFrame, layer: Layer, load_time: datetime) -> None:
    """Deduplicate, clean and append raw sales lines, quarantining those with invalid dates.

    Deduplication uses a stateful aggregation because ``dropDuplicates`` would shuffle every copy
    of a line to one task. A line is new if it was first and last seen in the same micro-batch.
    """
    batch_time = current_timestamp()
    grouped = lines.withColumn("batch_time", batch_time).groupBy(*BRONZE[SALES])
    deduplicated_df = grouped.agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        has_valid_dates = first_invalid_sales_date().isNull()
        new_df = materialize(
            batch_df.filter("is_new").withColumn("possible", has_valid_dates),
            layer.spark,
        )
        cleaned_df = clean_table(SALES, new_df.filter("possible"), load_time.date())
        draft.declare(SALES, SILVER[SALES])
        outputs = {
            SALES: as_extracted(with_load_time(cleaned_df, load_time)),
            MISDATED_SALES: new_df.filter("NOT possible").select(*BRONZE[SALES]),
        }
        run_concurrently(
            layer.spark, [partial(draft.append, *output) for output in outputs.items()]
        )

    process_available(
        deduplicated_df, layer, "clean_sales_once", write_batch, mode="update"
    )


def track_latest_customers(changes: DataFrame, layer: Layer) -> None:
    """Upsert the latest cleaned record per customer, with a row count and last arrival time."""
    value_cols = [name for name in BRONZE[CUSTOMERS] if name != "cst_id"]
    latest_df = (
        changes.filter(isnotnull("cst_id"))
        .groupBy("cst_id")
        .agg(
            most_preferred(value_cols, latest_customer_first()).alias("best"),
            count("*").alias("rows_seen"),
            F.max(RECEIVED_AT).alias("last_received_at"),
        )
        .select(
            "cst_id",
            *(f"best.{name}" for name in value_cols),
            "rows_seen",
            "last_received_at",
        )
        .withColumns(customer_rules())
    )

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.declare(CURRENT_CUSTOMERS, dict(batch_df.dtypes), keyed_by="cst_id")
        draft.upsert(CURRENT_CUSTOMERS, materialize(batch_df, layer.spark))

    process_available(
        latest_df, layer, "track_latest_customers", write_batch, mode="update"
    )


def append_facts(lines: DataFrame, layer: Layer) -> None:
    """Append raw sales lines to the fact table, with surrogate keys from the current dimensions."""
    release = layer.current()
    products_df = release.read(DIM_PRODUCTS)
    customers_df = release.read(DIM_CUSTOMERS)

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.declare(FACT_SALES, GOLD[FACT_SALES] | {RECEIVED_AT: "timestamp_ntz"})
        draft.append(
            FACT_SALES, lookup_surrogate_keys(batch_df, products_df, customers_df)
        )

    process_available(
        lines.withColumns(sales_rules()), layer, "append_facts", write_batch
    )


def total_daily_sales(lines: DataFrame, layer: Layer, load_time: datetime) -> None:
    """Maintain totals per order date over the latest version of each sales line.

    A correction must retract the previous version, whatever its order date. Lines are therefore
    merged into a stored table, and the same release adds the upserted rows to the totals and
    subtracts the rows they replace.
    """
    with layer.change() as initial_draft:
        if SALES not in initial_draft.tables:
            declare_table(initial_draft, SALES)
            initial_draft.create(
                DAILY_SALES,
                dict(_aggregate_daily_totals(initial_draft.read(SALES)).dtypes),
            )

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        existing_df = draft.read(SALES)
        upserted_df = merge_batch(
            draft, SALES, batch_df, load_time, f"stream-{draft.number}"
        )
        replaced_df = lookup(
            existing_df, upserted_df.select(*SALES_KEY), SALES_KEY, "semi"
        )
        increments_df = _aggregate_daily_totals(upserted_df.withColumns(sales_rules()))
        daily_df = union_by_name(
            [
                draft.read(DAILY_SALES),
                increments_df,
                _aggregate_daily_totals(replaced_df, sign=-1),
            ]
        )
        totals_df = daily_df.groupBy("order_date").agg(
            *(F.sum(c).alias(c) for c in daily_df.columns[1:])
        )
        draft.replace(DAILY_SALES, totals_df.filter(col("line_count") > 0))

    process_available(lines, layer, "total_daily_sales", write_batch)


def monitor_quality(lines: DataFrame, layer: Layer, silver: Tables) -> None:
    """Maintain sales quality violation counts by arrival hour; ``silver`` holds the known keys."""
    known_keys = store_known_keys(silver)
    cleaned_df = lines.withColumns(
        {"stated": struct("sls_sales", "sls_price"), **sales_rules()}
    )
    matches_raw = (
        col(c).eqNullSafe(col("stated")[c]) for c in ("sls_sales", "sls_price")
    )
    violations = {
        "missing_dates": any_missing(*SALES_DATES),
        "repaired": ~all_of(matches_raw),
        "bad_measures": measures_unusable(*SALES_MEASURES),
        "unknown_products": col("unknown_product"),
        "unknown_customers": col("unknown_customer"),
    }

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        counts_df = flag_unknown_keys(batch_df, known_keys).select(
            truncate_to_hour(RECEIVED_AT).alias("hour_start"),
            lit(1).alias("line_count"),
            *(
                condition.cast("int").alias(name)
                for name, condition in violations.items()
            ),
        )
        if HOURLY_FAULTS in draft.tables:
            counts_df = union_by_name([counts_df, draft.read(HOURLY_FAULTS)])
        sum_exprs = (F.sum(name).alias(name) for name in ["line_count", *violations])
        draft.replace(HOURLY_FAULTS, counts_df.groupBy("hour_start").agg(*sum_exprs))

    process_available(cleaned_df, layer, "monitor_quality", write_batch)


def _aggregate_daily_totals(lines: DataFrame, sign: int = 1) -> DataFrame:
    delay_days = datediff(col(RECEIVED_AT).cast("date"), "sls_order_dt")
    agg_exprs = {
        "line_count": count("*"),
        "quantity": total("sls_quantity"),
        "sales_amount": total("sls_sales"),
        "late_count": count_if(delay_days > _ON_TIME_DAYS),
    }
    by_day = lines.groupBy(col("sls_order_dt").alias("order_date"))
    return by_day.agg(*((expr * sign).alias(name) for name, expr in agg_exprs.items()))
