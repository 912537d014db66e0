"""Build, maintain, check and query a Starloom warehouse."""

import hashlib
import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.catalog import JOBS
from starloom.errors import (
    DataQualityError,
    IncompleteErasureError,
    RefreshFailed,
    WarehouseError,
)
from starloom.operators.stacking import union_with_labels
from starloom.plans.incremental.merges import merge_deliveries
from starloom.plans.incremental.star import refresh_gold
from starloom.plans.layers.bronze import (
    LOAD_REPORT,
    get_rejected_records,
    reload_from_files,
    read_stored_bronze,
)
from starloom.plans.layers.build import FAILED_REFRESHES, build_warehouse
from starloom.plans.layers.gold import publish_gold
from starloom.plans.layers.silver import refresh_silver, read_stored_silver
from starloom.plans.profiling.profiles import profile_bronze
from starloom.plans.quality.gold_checks import (
    check_gold,
    count_links,
    require_whole_star,
)
from starloom.plans.quality.silver_checks import (
    check_silver,
    require_passed,
    build_silver_checks,
)
from starloom.plans.reports.stored import gold_reports
from starloom.plans.upkeep.erasure import erase_customers
from starloom.plans.upkeep.freshness import measure_freshness
from starloom.plans.upkeep.gate import (
    REFERENTIAL_CHECKS,
    validate_and_merge_delivery,
    retry_held_deliveries,
)
from starloom.plans.upkeep.lineage import store_lineage
from starloom.schemas import (
    BRONZE,
    CUSTOMERS,
    DELIVERIES,
    EXTRACTS,
    INPUTS,
    SALES,
    Tables,
    to_ddl,
)
from starloom.session import build_session
from starloom.sources.csv_files import read_records
from starloom.sources.tables import TODAY
from starloom.sources.warehouse import LAYERS, Warehouse, find_stale_gold_tables
from starloom.streaming import loads
from starloom.streaming.runner import read_landing_stream

Command = Callable[[SparkSession, Namespace], DataFrame | None]

# The streaming loads, each with the input table whose columns its landing files have.
_STREAM_INPUTS = {
    "records": EXTRACTS,
    "customers": DELIVERIES[CUSTOMERS],
    "sales": DELIVERIES[SALES],
    "facts": DELIVERIES[SALES],
    "daily-sales": DELIVERIES[SALES],
    "quality": DELIVERIES[SALES],
}


def build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild all three layers from CSV files, and report on every file."""
    warehouse = Warehouse(spark, args.warehouse)
    records = read_records(spark, dict(args.paths))
    if not build_warehouse(
        warehouse, records, _resolve_now(args), args.check, args.resume
    ):
        raise RefreshFailed(
            f"silver and gold are empty; see the audit table {FAILED_REFRESHES}"
        )
    return warehouse.bronze.read(LOAD_REPORT)


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Empty and reload bronze tables from CSV files; a table with a bad record stays empty."""
    return reload_from_files(Warehouse(spark, args.warehouse).bronze, dict(args.paths))


def rejects(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the bad records of CSV files, with line number and reason, without loading them."""
    return get_rejected_records(read_records(spark, dict(args.paths)), args.all_pieces)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver from stored bronze, all or nothing."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh_silver(
        warehouse.silver,
        read_stored_bronze(warehouse.bronze.current()),
        _resolve_now(args),
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge deliveries, given as Parquet, into their silver tables, all or nothing."""
    warehouse = Warehouse(spark, args.warehouse)
    deliveries = _read_deliveries(spark, args)
    bronze = read_stored_bronze(warehouse.bronze.current())
    merge_deliveries(
        warehouse.silver,
        deliveries,
        bronze,
        _resolve_now(args),
        _resolve_delivery_id(deliveries, args),
    )


def offer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge each delivery in turn, unless it adds violations of the blocking checks."""
    warehouse = Warehouse(spark, args.warehouse)
    deliveries = _read_deliveries(spark, args)
    terms = _resolve_now(args), _resolve_delivery_id(deliveries, args), args.blocking
    decisions = {
        t: validate_and_merge_delivery(warehouse, t, rows, *terms)
        for t, rows in deliveries.items()
    }
    if held := {
        table: made.blocked_by for table, made in decisions.items() if made.blocked_by
    }:
        raise DataQualityError(f"deliveries are held in the audit tables: {held}")
    return union_with_labels(
        "table_name", {t: made.report(spark) for t, made in decisions.items()}
    )


def retry(spark: SparkSession, args: Namespace) -> None:
    """Offer the held deliveries again, and merge those that now pass the blocking checks."""
    decisions = retry_held_deliveries(
        Warehouse(spark, args.warehouse), _resolve_now(args), args.blocking
    )
    for (table, delivery_id), made in decisions.items():
        outcome = (
            f"held by {', '.join(made.blocked_by)}" if made.blocked_by else "published"
        )
        print(f"{table} {delivery_id}: {outcome}")
    if any(made.blocked_by for made in decisions.values()):
        raise DataQualityError("some deliveries are still held in the audit tables")


def publish(spark: SparkSession, args: Namespace) -> None:
    """Bring gold up to date with silver, keeping its surrogate keys."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.renumber:
        publish_gold(warehouse, force=True)
    else:
        refresh_gold(warehouse)


def erase(spark: SparkSession, args: Namespace) -> None:
    """Remove the customers whose ids a Parquet table lists as cst_id from every layer."""
    ids = spark.read.parquet(args.requests).select("cst_id")
    if remaining := erase_customers(Warehouse(spark, args.warehouse), ids):
        print("\n".join(remaining))
        raise IncompleteErasureError(
            "the tables are clean, but the listed folders must be removed too"
        )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Load the Parquet files that have landed in a folder since the last call."""
    warehouse = Warehouse(spark, args.warehouse)
    now = _resolve_now(args)
    known = read_stored_silver(warehouse.silver.current())
    drain = {
        "records": partial(loads.ingest_records, layer=warehouse.bronze),
        "customers": partial(loads.track_latest_customers, layer=warehouse.silver),
        "sales": partial(loads.clean_sales_once, layer=warehouse.silver, load_time=now),
        "facts": partial(loads.append_facts, layer=warehouse.gold),
        "daily-sales": partial(
            loads.total_daily_sales, layer=warehouse.marts, load_time=now
        ),
        "quality": partial(loads.monitor_quality, layer=warehouse.audit, silver=known),
    }[args.load]
    drain(
        read_landing_stream(
            spark, args.landing, INPUTS[_STREAM_INPUTS[args.load]], args.max_files
        )
    )


def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run all silver checks and store their findings, or show the violations of one."""
    warehouse = Warehouse(spark, args.warehouse)
    today = _resolve_now(args).date()
    silver = read_stored_silver(warehouse.silver.current())
    if args.name:
        return build_silver_checks(today)[args.name].violations(silver)
    counts = check_silver(warehouse.audit, silver, today)
    require_passed(counts, args.require)
    return counts


def check_star(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the gold checks, store their findings, and count the rows that link to nothing."""
    warehouse = Warehouse(spark, args.warehouse)
    check_gold(warehouse)
    require_whole_star(warehouse.gold.current())
    warehouse.register("gold")
    return count_links(warehouse)


def freshness(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the rows that each gold table lacks, or has in excess, against the current silver."""
    return measure_freshness(Warehouse(spark, args.warehouse))


def lineage(spark: SparkSession, args: Namespace) -> DataFrame:
    """After a build, store the files and lines behind every fact row."""
    return store_lineage(Warehouse(spark, args.warehouse), _resolve_now(args).date())


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute a report from stored gold."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.warn_if_stale()
    return gold_reports(_resolve_now(args).date())[args.name](warehouse.gold.current())


def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the standard profiles of stored bronze and store their rows."""
    warehouse = Warehouse(spark, args.warehouse)
    bronze = read_stored_bronze(warehouse.bronze.current())
    keys = _read_product_keys(spark, args)
    return profile_bronze(
        warehouse.audit, bronze, _resolve_now(args).date(), keys, args.order_dates
    )


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query the schemas bronze, silver, gold, marts and audit with Spark SQL."""
    Warehouse(spark, args.warehouse).register()
    return spark.sql(args.query)


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named job over a folder of Parquet input tables."""
    job = JOBS[args.job]
    given = {
        "output_dir": args.warehouse,
        "load_time": args.now,
        "today": args.now and args.now.date(),
        "product_keys": _read_product_keys(spark, args),
        "bounds": args.order_dates,
    }
    accepted = inspect.signature(job).parameters
    options = {
        name: v for name, v in given.items() if v is not None and name in accepted
    }
    return job(spark, args.data, **options)


def status(spark: SparkSession, args: Namespace) -> None:
    """Show each layer's tables and which are stale, or the folders that no table uses any more."""
    warehouse = Warehouse(spark, args.warehouse)
    for name, layer in warehouse.layers.items():
        if args.unused:
            for folder in layer.unused_folders():
                print(folder)
            continue
        release = layer.current()
        stale = (
            find_stale_gold_tables(release, warehouse.silver.current())
            if name == "gold"
            else []
        )
        print(f"{name}: release {release.number}")
        for table, stored in sorted(release.tables.items()):
            warning = "  stale: silver has changed since" if table in stale else ""
            print(
                f"  {table:32}{len(stored.folders + stored.retractions):6} folders{warning}"
            )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table that many appends or merges have scattered, without changing a row."""
    Warehouse(spark, args.warehouse).layers[args.layer].compact(args.table)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, job in JOBS.items():
            print(f"{name:28}{_get_doc_summary(job)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    spark.sparkContext.setLogLevel(args.spark_log)
    try:
        result = args.command(spark, args)
    except WarehouseError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("jobs", help="List the named jobs.").set_defaults(command=None)

    def add(
        command: Command, needs_warehouse: bool = True, paths_of: Collection[str] = ()
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = _get_doc_summary(command)
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(command=command)
        options.add_argument("--warehouse", required=needs_warehouse, metavar="FOLDER")
        options.add_argument("--now", type=datetime.fromisoformat, help="the load time")
        options.add_argument(
            "--output", metavar="FOLDER", help="a new folder for the whole result"
        )
        options.add_argument(
            "--show", type=int, default=40, metavar="ROWS", help="rows to print"
        )
        options.add_argument(
            "--spark-log", default="ERROR", choices=["ERROR", "WARN", "INFO"]
        )
        if paths_of:
            pair = partial(_table_and_path, paths_of)
            options.add_argument("paths", nargs="+", type=pair, metavar="TABLE=PATH")
        return options

    options = add(build, paths_of=BRONZE)
    options.add_argument(
        "--check", action="store_true", help="also check silver and gold"
    )
    options.add_argument(
        "--resume", action="store_true", help="finish the build with this --now"
    )
    options = add(rejects, needs_warehouse=False, paths_of=BRONZE)
    options.add_argument(
        "--all-pieces", action="store_true", help="the whole text of long records"
    )
    add(load, paths_of=BRONZE)
    add(refresh)
    add(publish).add_argument(
        "--renumber", action="store_true", help="rebuild, with keys from 1"
    )

    a_check = {"choices": build_silver_checks(TODAY), "metavar": "CHECK"}
    for command in (merge, offer):
        options = add(command, paths_of=DELIVERIES)
        options.add_argument(
            "--delivery", metavar="ID", help="default: from the files' names"
        )
    for gated in (options, add(retry)):
        gated.add_argument(
            "--blocking", nargs="+", default=REFERENTIAL_CHECKS, **a_check
        )
    add(erase).add_argument("requests", metavar="PATH")

    options = add(stream)
    options.add_argument("load", choices=_STREAM_INPUTS)
    options.add_argument("landing", metavar="FOLDER")
    options.add_argument(
        "--max-files", type=int, default=1000, help="files per micro-batch"
    )

    either = add(check).add_mutually_exclusive_group()
    either.add_argument("name", nargs="?", **a_check)
    either.add_argument(
        "--require", nargs="+", default=[], help="fail unless passed", **a_check
    )
    add(check_star)
    add(freshness)
    add(lineage)
    _add_profile_options(add(profile))
    add(report).add_argument("name", choices=gold_reports(TODAY))
    add(sql).add_argument("query")

    add(status).add_argument(
        "--unused", action="store_true", help="list removable folders"
    )
    options = add(compact)
    options.add_argument("layer", choices=LAYERS)
    options.add_argument("table")

    options = add(run, needs_warehouse=False)
    options.add_argument("job", choices=JOBS, metavar="JOB")
    options.add_argument("data", metavar="FOLDER")
    _add_profile_options(options)
    return parser


def _add_profile_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--product-keys", metavar="FILE", help="profile these only, one per line"
    )
    options.add_argument(
        "--order-dates", nargs=2, type=int, metavar="YYYYMMDD", help="first, last"
    )


def _read_product_keys(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return spark.read.text(args.product_keys) if args.product_keys else None


def _read_deliveries(spark: SparkSession, args: Namespace) -> Tables:
    return {
        table: spark.read.schema(to_ddl(INPUTS[DELIVERIES[table]])).parquet(path)
        for table, path in args.paths
    }


def _resolve_delivery_id(deliveries: Tables, args: Namespace) -> str:
    files = sorted(file for rows in deliveries.values() for file in rows.inputFiles())
    return args.delivery or hashlib.sha256("\n".join(files).encode()).hexdigest()[:16]


def _table_and_path(tables: Collection[str], text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in tables or not path:
        raise ArgumentTypeError(
            f"expected TABLE=PATH, with TABLE one of {', '.join(tables)}"
        )
    return table, path


def _resolve_now(args: Namespace) -> datetime:
    return args.now or datetime.now()


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
