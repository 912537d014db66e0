"""Exact deduplication using the naming technique of Karp, Miller and Rosenberg (1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer
ID (the ``name`` column). Adjacent IDs are then paired and the pairs assigned IDs in the same way,
until each text is reduced to a single ID. Two texts get the same ID at the same level if and only
if they are equal: hashes are only used to partition and sort, so collisions cannot merge texts.

The sort is range-partitioned with a salt to avoid skew, so a block shared by a third of all
documents is spread over many tasks. The text is shuffled once; later levels move 16 bytes per pair.
"""

from collections.abc import Iterator, Sequence

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    greatest,
    isnotnull,
    length,
    lit,
    lpad,
    posexplode,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from starloom.llm.documents import (
    ROW_KEY_TYPE,
    apply_dedup_decisions,
    build_row_key,
    text_bytes,
)
from starloom.llm.workers import map_rows
from starloom.operators.joins import lookup
from starloom.operators.stacking import union_by_name
from starloom.sources.scratch import materialize

BLOCK_BYTES = 4096

# `place` is an item's index among the `width` items that a text has at the current level. Summing
# `repeats` over a text's items gives the number of rows that share its row key (`handle`).
_ITEM_COLUMNS = ["handle", "place", "width", "repeats"]
_RANKED_SCHEMA = f"handle {ROW_KEY_TYPE}, place int, width int, repeats bigint, name bigint, seam binary"
_RANK_BITS = 40
_NO_VALUE_ID = -1


def mark_exact_duplicates(
    docs: DataFrame, carry: Sequence[Column] = (), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns per row.

    Among identical texts, the largest ID is kept; null IDs rank last. Null text is treated as
    empty, and no normalization is applied. Duplicate rows each count toward the group size and are
    marked identically. Other columns are ignored, and empty input gives an empty result.
    """
    keyed_df = docs.select(
        build_row_key().alias("handle"), struct(*carry).alias("carried")
    )
    return lookup(
        keyed_df, _build_dedup_decisions(docs, block_bytes), ["handle"]
    ).select(
        "handle.doc_id",
        coalesce("keep_id", "handle.doc_id").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce("kept", lit(True)).alias("kept"),
        "carried.*",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one full row per distinct text, from those that ``mark_exact_duplicates`` keeps."""
    return apply_dedup_decisions(docs, _build_dedup_decisions(docs, block_bytes))


def assign_text_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the text ID (``identity``) and row count (``repeats``) for each row key (``handle``).

    Text IDs are only comparable within a single call.
    """
    texts_df = docs.select(build_row_key().alias("handle"), text_bytes().alias("text"))
    last_position = greatest(length("text"), lit(1))
    block_starts = sequence(lit(1), last_position, lit(block_bytes))
    blocks = transform(
        block_starts, lambda start: substring("text", start, block_bytes)
    )
    items_df = texts_df.select(
        "handle",
        ceil(last_position / block_bytes).cast("int").alias("width"),
        posexplode(blocks).alias("place", "value"),
    )
    level_dfs = [
        _assign_value_ids(
            items_df.withColumn("repeats", (col("place") == 0).cast("bigint"))
        )
    ]
    max_width = level_dfs[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        level_dfs.append(
            _assign_value_ids(
                _pair_adjacent_ids(level_dfs[-1].filter(col("width") > 1))
            )
        )
    final_ids_df = union_by_name(
        level_df.filter(col("width") == 1).withColumn("level", lit(level))
        for level, level_df in enumerate(level_dfs)
    )
    text_id = struct("level", "name").alias("identity")
    return final_ids_df.groupBy("handle", text_id).agg(
        F.sum("repeats").alias("repeats")
    )


def _build_dedup_decisions(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return a keep/drop decision for each row key whose text occurs in more than one row."""
    text_ids_df = materialize(assign_text_ids(docs, block_bytes))
    groups_df = text_ids_df.groupBy("identity").agg(
        F.max("handle.doc_id").alias("keep_id"), F.sum("repeats").alias("group_size")
    )
    duplicates_df = lookup(
        text_ids_df, groups_df.filter(col("group_size") > 1), ["identity"], "inner"
    )
    is_kept = col("handle.doc_id").eqNullSafe(col("keep_id"))
    return materialize(duplicates_df.drop("identity").withColumn("kept", is_kept))


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Build the next level's items by concatenating adjacent IDs, padding an unpaired last ID."""

    def get_hex_id(parity: int) -> Column:
        value_id = F.max(
            when(col("place") % 2 == parity, col("name")).otherwise(_NO_VALUE_ID)
        )
        return lpad(F.hex(value_id), 16, "0")

    pair_index = shiftright("place", 1)
    pair_count = shiftright(col("width") + 1, 1)
    return ids_df.groupBy(
        "handle", pair_index.alias("place"), pair_count.alias("width")
    ).agg(
        F.sum("repeats").alias("repeats"),
        unhex(concat(get_hex_id(0), get_hex_id(1))).alias("value"),
    )


def _assign_value_ids(items_df: DataFrame) -> DataFrame:
    """Replace each item's ``value`` with an ID (``name``), using one ID per distinct value."""
    sorted_df = (
        items_df.select(xxhash64("value").alias("digest"), "value", *_ITEM_COLUMNS)
        .withColumn("spread", xxhash64("handle", "place", spark_partition_id()))
        .repartitionByRange("digest", "spread")
        .drop("spread")
        .sortWithinPartitions("digest", "value")
    )
    ranked_df = materialize(map_rows(sorted_df, rank_slice, _RANKED_SCHEMA))
    # A value that spans several partitions gets an ID in each, so remap them to the smallest. Only
    # boundary values can span partitions, so this broadcast is bounded by the number of partitions.
    id_mapping_df = (
        ranked_df.filter(isnotnull("seam"))
        .select(
            "name", F.min("name").over(Window.partitionBy("seam")).alias("first_name")
        )
        .filter(col("name") != col("first_name"))
    )
    joined_df = ranked_df.filter(isnotnull("place")).join(
        broadcast(id_mapping_df), "name", "left"
    )
    return joined_df.select(
        *_ITEM_COLUMNS, coalesce("first_name", "name").alias("name")
    )


def rank_slice(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Assign IDs to a sorted partition's distinct values, then emit boundary values as ``seam``."""
    task_context = TaskContext.get()
    value_id = (task_context.partitionId() if task_context else 0) << _RANK_BITS
    first_run_ids = None
    run_ids = {}
    run_digest = None
    for digest, value, *item in rows:
        if digest != run_digest:
            run_ids, run_digest = {}, digest
        if value not in run_ids:
            value_id += 1
            run_ids[value] = value_id
        first_run_ids = first_run_ids or run_ids
        yield *item, run_ids[value], None
    for value, value_id in {**(first_run_ids or {}), **run_ids}.items():
        yield *[None] * len(_ITEM_COLUMNS), value_id, value
