"""Token totals by source, language and tokenizer version, updated incrementally with signed deltas.

The ledger has two tables. ``entries`` is an append-only log of signed counts per document: an
insert appends the count, a delete its negation, and an update the difference. ``totals`` is their
sum by source, language and tokenizer version. Each batch tokenizes only its own documents and
applies only its own entries to the totals. The entries, totals and batch id are published
atomically in one release, so a failed batch has no effect and a replayed batch is skipped.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    explode,
    grouping,
    lit,
    map_from_arrays,
    regexp_count,
    struct,
)

from starloom.operators.joins import lookup
from starloom.operators.stacking import union_by_name
from starloom.sources.layer import Layer
from starloom.sources.scratch import materialize
from starloom.sources.tables import empty_table

_GROUP_FIELDS = {"source": "string", "lang": "string", "tokenizer_version": "string"}
_MEASURE_FIELDS = {"n_documents": "bigint", "n_tokens": "bigint"}
_TOTALS_SCHEMA = {**_GROUP_FIELDS, **_MEASURE_FIELDS}
_ENTRIES_SCHEMA = {"batch_id": "string", "doc_id": "bigint", **_TOTALS_SCHEMA}


def count_words(text: Column | str = "text") -> Column:
    """Count whitespace-separated words, as a baseline for measuring tokens per word."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0))


def count_tokens(docs: DataFrame, counters: Mapping[str, Column]) -> DataFrame:
    """Return one row per document and tokenizer version, with ``n_tokens`` from its counter."""
    counts_df = docs.select(
        "doc_id", "source", "lang", array(*counters.values()).alias("counts")
    )
    counts_by_version = map_from_arrays(lit(list(counters)), "counts")
    return counts_df.select(
        "doc_id",
        "source",
        "lang",
        explode(counts_by_version).alias("tokenizer_version", "n_tokens"),
    )


class TokenLedger:
    """A single-writer token ledger stored in ``folder``, or in a scratch folder by default.

    A null source or language forms its own group. Rows in a batch that share an id, including null,
    are all counted and are later replaced or deleted together. Null counts are treated as 0,
    deleting an unknown id is a no-op, extra columns are ignored, and empty groups are dropped.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._layer = Layer(spark, folder)

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch atomically. Skip it and return False if its id was already committed.

        The ids in ``deleted`` are first removed for every tokenizer version. Then ``counts``, as
        returned by ``count_tokens``, is upserted by document id and tokenizer version.
        """
        with self._layer.change() as draft:
            if f"batch {batch_id}" in draft.notes:
                return False
            draft.declare("entries", _ENTRIES_SCHEMA)
            draft.declare("totals", _TOTALS_SCHEMA)
            raw_deltas = _compute_deltas(draft.read("entries"), counts, deleted)
            deltas = materialize(_sum_deltas(raw_deltas, "doc_id", *_GROUP_FIELDS))
            draft.append("entries", deltas.withColumn("batch_id", lit(batch_id)))
            draft.replace(
                "totals",
                _sum_deltas(
                    union_by_name([draft.read("totals"), deltas]), *_GROUP_FIELDS
                ),
            )
            draft.notes[f"batch {batch_id}"] = draft.number
        return True

    def compact(self) -> None:
        """Compact the log to one entry per live document and version so later batches read less."""
        with self._layer.change() as draft:
            if "entries" in draft.tables:
                net_counts = _sum_deltas(
                    draft.read("entries"), "doc_id", *_GROUP_FIELDS
                )
                draft.rewrite("entries", net_counts.withColumn("batch_id", lit(None)))

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` by source, language and tokenizer version."""
        return self._read("totals", _TOTALS_SCHEMA)

    def entries(self) -> DataFrame:
        """Return each batch's per-document deltas. Compacted entries have a null ``batch_id``."""
        return self._read("entries", _ENTRIES_SCHEMA)

    def rollup(self) -> DataFrame:
        """Return the totals with subtotals across sources and languages, per tokenizer version."""
        grouping_sets = [["source", "lang"], ["source"], ["lang"], []]
        grouped = self.totals().groupingSets(
            [[*s, "tokenizer_version"] for s in grouping_sets], *_GROUP_FIELDS
        )
        return grouped.agg(
            (grouping("source") == 1).alias("all_sources"),
            (grouping("lang") == 1).alias("all_langs"),
            *(F.sum(measure).alias(measure) for measure in _MEASURE_FIELDS),
        )

    def _read(self, table: str, schema: dict[str, str]) -> DataFrame:
        release = self._layer.current()
        return (
            release.read(table)
            if release.number
            else empty_table(release.spark, schema)
        )


def _compute_deltas(
    entries: DataFrame, counts: DataFrame | None, deleted: DataFrame | None
) -> DataFrame:
    """Return the new counts plus a negated copy of each existing entry the batch supersedes."""
    # Wrap the id in a struct to make the join key null-safe.
    join_key = struct(col("doc_id").cast("bigint").alias("id"))
    version_col = "tokenizer_version"
    delta_dfs, key_dfs = [entries.limit(0)], []
    if counts is not None:
        counts = materialize(counts.select("doc_id", *_GROUP_FIELDS, "n_tokens"))
        delta_dfs.append(counts.fillna(0, "n_tokens").withColumn("n_documents", lit(1)))
        key_dfs.append(
            counts.select(
                join_key.alias("document"), version_col, lit(False).alias("gone")
            )
        )
    if deleted is not None:
        tombstone_cols = lit(None).cast("string").alias(version_col), lit(True).alias(
            "gone"
        )
        key_dfs.append(deleted.select(join_key.alias("document"), *tombstone_cols))
    if key_dfs and not entries.isEmpty():
        agg_exprs = collect_set(version_col).alias("versions"), F.max("gone").alias(
            "gone"
        )
        affected_docs = union_by_name(key_dfs).groupBy("document").agg(*agg_exprs)
        existing = lookup(
            entries.withColumn("document", join_key),
            affected_docs,
            ["document"],
            "inner",
        )
        superseded = existing.filter(
            col("gone") | array_contains("versions", col(version_col))
        )
        delta_dfs.append(
            superseded.withColumns({name: -col(name) for name in _MEASURE_FIELDS})
        )
    return union_by_name(df.select("doc_id", *_TOTALS_SCHEMA) for df in delta_dfs)


def _sum_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    sums = deltas.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in _MEASURE_FIELDS)
    )
    return sums.filter((col("n_documents") != 0) | (col("n_tokens") != 0))
