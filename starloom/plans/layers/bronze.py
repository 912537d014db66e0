"""Bronze layer: validate CSV records and parse them into typed rows, without cleaning.

The input is a DataFrame of ``file_name``, ``line_no``, ``target_table`` and ``line_text``.
Records from ``read_records`` already have a ``reason``, and long ones are split into chunks.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    size,
    split,
    when,
)

from starloom.concurrency import run_concurrently
from starloom.functions.codegen import prevent_inlining
from starloom.functions.csv_fields import parse_field, split_fields, strip_trailing_cr
from starloom.operators.filtering import where_computed
from starloom.operators.joins import lookup
from starloom.schemas import BRONZE, LINEAGE, Tables
from starloom.sources.csv_files import schema_violation_reason, read_records
from starloom.sources.layer import Layer
from starloom.sources.release import Draft, Release
from starloom.sources.scratch import materialize
from starloom.sources.tables import LazyTables

LOAD_REPORT = "load_report"
REJECTED_RECORDS = "rejected_records"

# Failure scopes: one invalid record rejects either its whole file or its whole table.
FILE_SCOPE = ("target_table", "file_name")
TABLE_SCOPE = ("target_table",)


def validate_records(records: DataFrame) -> DataFrame:
    """Return the data records of known tables with a rejection ``reason`` (null if valid)."""
    in_scope = _is_data_record() & col("target_table").isin(*BRONZE)
    return records.filter(in_scope).withColumn(
        "reason", _rejection_reason(records, list(BRONZE))
    )


def get_rejected_records(records: DataFrame, all_pieces: bool = False) -> DataFrame:
    """Return the records that violate their table's schema, with the rejection reason.

    A chunked record yields only its first chunk, or one row per chunk if ``all_pieces`` is set.
    """
    candidates = records if all_pieces else _filter_first_chunks(records)
    return where_computed(validate_records(candidates), isnotnull("reason"))


def parse_records(valid_records: DataFrame, table: str) -> DataFrame:
    """Parse the valid data records of ``table`` into typed columns, matching fields by position."""
    record = col("line_text")
    tokens = col("pieces")
    # Fast path: a valid record with one token per column has no embedded commas to handle.
    fields = when(size(tokens) == len(BRONZE[table]), tokens).otherwise(
        split_fields(record)
    )
    tokenized = (
        valid_records.filter(col("target_table") == table)
        .withColumn("pieces", split(strip_trailing_cr(record), ","))
        .withColumn("fields", fields)
    )
    typed_cols = [
        prevent_inlining(parse_field(get("fields", index), data_type)).alias(name)
        for index, (name, data_type) in enumerate(BRONZE[table].items())
    ]
    return tokenized.select(*LINEAGE, *typed_cols)


def load_bronze(
    layer: Layer,
    records: DataFrame,
    tables: Sequence[str] = tuple(BRONZE),
    failure_scope: Sequence[str] = FILE_SCOPE,
    load_id: str = "",
) -> DataFrame:
    """Overwrite the given bronze tables with rows from valid files and return a per-file report.

    The first pass validates and keeps only per-file counts; the second parses the files that
    passed. No records are shuffled. ``load_id`` is saved in the release metadata so that a
    restart can identify its load.
    """
    records = _filter_first_chunks(records).filter(col("target_table").isin(*tables))
    with layer.change() as draft:
        draft.replace(LOAD_REPORT, _build_file_report(records, tables, failure_scope))
        report = draft.read(LOAD_REPORT)
        failed_files = report.filter(col("status") == "failed").select(*FILE_SCOPE)
        valid_records = lookup(
            records.filter(_is_data_record()), failed_files, FILE_SCOPE, "anti"
        )

        def load_table(table: str) -> None:
            draft.create(table, LINEAGE | BRONZE[table])
            draft.append(table, parse_records(valid_records, table))

        run_concurrently(layer.spark, [partial(load_table, table) for table in tables])
        draft.notes["load_id"] = load_id
    return report


def reload_from_files(layer: Layer, paths: Mapping[str, str]) -> DataFrame:
    """Truncate and reload each table from its CSV path. Tables with invalid records stay empty."""
    return load_bronze(
        layer, read_records(layer.spark, paths), list(paths), TABLE_SCOPE
    )


def store_extracts(draft: Draft, extracts: Tables) -> None:
    """Write already typed tables to bronze, with null file name and line number."""
    null_lineage = {
        name: lit(None).cast(data_type) for name, data_type in LINEAGE.items()
    }

    def write_table(table: str) -> None:
        draft.create(table, LINEAGE | BRONZE[table])
        draft.append(table, extracts[table].withColumns(null_lineage))

    run_concurrently(draft.spark, [partial(write_table, table) for table in extracts])


def read_stored_bronze(release: Release) -> Tables:
    """Read the bronze tables of a release, without the lineage columns."""
    return LazyTables(BRONZE, lambda table: release.read(table).select(*BRONZE[table]))


def _build_file_report(
    records: DataFrame, tables: Sequence[str], failure_scope: Sequence[str]
) -> DataFrame:
    validated = records.withColumn(
        "reason", when(_is_data_record(), _rejection_reason(records, tables))
    )
    file_counts = validated.groupBy(*FILE_SCOPE).agg(
        count_if(_is_data_record()).alias("records"),
        count("reason").alias("bad_records"),
    )
    has_failed = col("bad_records") > 0
    if failure_scope == TABLE_SCOPE:
        file_counts = materialize(file_counts)
        failed_tables = (
            file_counts.filter(has_failed).agg(collect_set("target_table")).scalar()
        )
        has_failed = array_contains(failed_tables, col("target_table"))
    return file_counts.withColumns(
        {
            "status": when(has_failed, "failed").otherwise("loaded"),
            "rows_loaded": when(has_failed, 0).otherwise(col("records")),
        }
    )


def _is_data_record() -> Column:
    return col("line_no") != 1


def _filter_first_chunks(records: DataFrame) -> DataFrame:
    return records.filter(col("piece") == 0) if "piece" in records.columns else records


def _rejection_reason(records: DataFrame, tables: Sequence[str]) -> Column:
    return (
        col("reason")
        if "reason" in records.columns
        else schema_violation_reason(tables)
    )
