"""Helpers for document tables, whose schema must include a bigint ``doc_id`` and a ``text`` column.

Ids should be unique, but this is not required. Each row is identified by a row key (``handle``)
that combines the id with a hash of the text, to distinguish rows with null or duplicate ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from starloom.operators.joins import lookup

ROW_KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, variant: bigint>"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def sanitize_text(text: Column | str = "text") -> Column:
    """Make text safe to read in Python: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def text_bytes(text: Column | str = "text") -> Column:
    """Return the raw bytes of the text, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def build_row_key() -> Column:
    """A row's address. Handles sort by id, with missing ids last; repeated rows share one."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_bytes()).alias("variant"),
    )


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents retained after deduplication, with all their columns.

    ``decisions`` has a row key (``handle``), a keep flag (``kept``) and a row count (``repeats``).
    Rows without a decision are retained. For each kept key, exactly one row is retained.
    """
    keyed_docs = docs.select(
        build_row_key().alias("handle"), struct("*").alias("document")
    )
    removals = decisions.filter(~col("kept") | (col("repeats") > 1))
    retained_docs = lookup(keyed_docs, removals.select("handle"), ["handle"], "anti")
    duplicate_keys = removals.filter("kept").select("handle")
    if not duplicate_keys.isEmpty():
        deduped_docs = lookup(
            keyed_docs, duplicate_keys, ["handle"], "semi"
        ).dropDuplicates(["handle"])
        retained_docs = retained_docs.unionByName(deduped_docs)
    return retained_docs.select("document.*")
