"""Cost-balanced packing of tokenized documents into training sequences.

With attention masked at document boundaries, the cost of a chunk of n tokens has a linear and a
quadratic term. Chunks are assigned longest first, each to the lowest-cost sequence with enough free
space. A chunk that fits in no sequence is split to fill the one with the most free space, so only
the minimum number of sequences is used.

Documents are hash-partitioned into pools of roughly equal size, which are tokenized and packed
independently. This takes one shuffle and leaves less than one sequence of padding per pool.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starloom.llm.documents import sanitize_text
from starloom.llm.tokenizing import TokenizerFile
from starloom.llm.word_cache import ID_TYPE
from starloom.llm.workers import batch_by_weight, map_rows
from starloom.session import shuffle_partitions

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)
_ROW_BYTES = 16
_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class Packing:
    """Settings for the sequence length, the EOS token id and the attention cost model.

    In a transformer of width d, attention costs as much as the other layers at about 6d tokens;
    that length is ``break_even``. ``pool_bytes`` is the amount of text that is packed together.
    """

    capacity: int = 2048
    end_id: int = 1
    break_even: int = 6 * 1024
    pool_bytes: int = 2 * 1024 * 1024

    def cost(self, num_tokens: int) -> float:
        """Estimate the cost of a chunk, in units of the linear cost of one token."""
        return num_tokens + num_tokens * num_tokens / self.break_even


class Placement(NamedTuple):
    """The sequence and offset assigned to a document chunk."""

    sequence: int
    offset: int
    document: int
    start: int
    length: int


def pack(
    docs: DataFrame, tokenizer: TokenizerFile, packing: Packing = Packing()
) -> DataFrame:
    """Return one row per packed chunk, with its document and sequence offsets and token ``ids``.

    Token ids are little-endian 32-bit integers. A null or empty text yields only the EOS id, and a
    long text spans sequences. Every row is packed, even if its id is null or duplicated. Other
    columns are ignored. Ties are broken by id and text, so the result does not depend on the
    partitioning. Sequence ids are unique but not consecutive.
    """
    total_bytes = docs.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_BYTES)
    ).first()[0]
    num_pools = (total_bytes or 0) // packing.pool_bytes + 1
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    pooled = texts.select(
        pmod(xxhash64("doc_id", "text"), lit(num_pools)).alias("pool"), "*"
    )
    num_partitions = min(num_pools, shuffle_partitions(docs.sparkSession))
    partitioned = pooled.repartitionById(
        num_partitions, (col("pool") % num_partitions).cast("int")
    )
    ordered = partitioned.sortWithinPartitions(*pooled.columns)
    return map_rows(ordered, partial(_pack_pools, tokenizer, packing), _PIECES_SCHEMA)


def assemble_sequences(
    chunks: DataFrame, packing: Packing = Packing(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and the chunk ``lengths`` for attention masks.

    A sequence is padded to capacity unless its token count is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    num_tokens = F.sum("length").cast("int")
    padded_length = when(bit_count(num_tokens) == 1, num_tokens).otherwise(
        packing.capacity
    )
    padded_ids = rpad(concatenated_ids, col("width") * ID_TYPE.itemsize, padding)
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), padded_length.alias("width")
    )
    lengths = col("pieces.length").alias("lengths")
    return sequences.select("sequence_id", padded_ids.alias("ids"), lengths)


def plan_placements(lengths: Sequence[int], packing: Packing) -> Iterator[Placement]:
    """Assign documents of the given lengths to the minimum number of sequences."""
    capacity = packing.capacity
    chunks = [
        (-min(capacity, length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    heapq.heapify(chunks)
    # Chunk lengths never increase, so sequences stay pending, emptiest first, until a chunk fits.
    pending = [(0, 0.0, seq_index) for seq_index in range(-(-sum(lengths) // capacity))]
    eligible: list[tuple[float, int, int]] = []
    while chunks:
        neg_length, doc_index, start = heapq.heappop(chunks)
        length = -neg_length
        while pending and pending[0][0] + length <= capacity:
            used, cost, seq_index = heapq.heappop(pending)
            heapq.heappush(eligible, (cost, used, seq_index))
        if eligible:
            cost, used, seq_index = heapq.heappop(eligible)
        else:
            used, cost, seq_index = heapq.heappop(pending)
            length, remainder = capacity - used, used + length - capacity
            heapq.heappush(chunks, (-remainder, doc_index, start + length))
        yield Placement(seq_index, used, doc_index, start, length)
        heapq.heappush(pending, (used + length, cost + packing.cost(length), seq_index))


def _pack_pools(
    tokenizer: TokenizerFile, packing: Packing, rows: Iterator[tuple]
) -> Iterator[tuple]:
    encode = tokenizer.encoder()
    eos = np.array([packing.end_id], ID_TYPE)
    for pool_id, pool_rows in groupby(rows, itemgetter(0)):
        base_seq_id = pool_id << _SEQUENCE_BITS
        # Only heavy skew from identical rows can overfill a pool; it is then packed in batches.
        for docs in batch_by_weight(
            pool_rows, lambda row: len(row[2]) + _ROW_BYTES, 4 * packing.pool_bytes
        ):
            encoded = [
                np.concatenate([ids, eos]) for ids in encode([row[2] for row in docs])
            ]
            placements = sorted(plan_placements(list(map(len, encoded)), packing))
            for seq_index, offset, doc_index, start, length in placements:
                ids, doc_id = encoded[doc_index], docs[doc_index][1]
                chunk = ids[start : start + length].tobytes()
                yield doc_id, start, length, len(
                    ids
                ), base_seq_id + seq_index, offset, chunk
            base_seq_id += placements[-1].sequence + 1
