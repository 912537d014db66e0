"""Bloom filtering to identify rows with no match in a large table, without shuffling them.

The filter is built from the table's keys and stored as a DataFrame within the broadcast threshold.
Each key sets one bit in every word of one block (row). A row missing any of its bits has no match.
The rest still need an exact join, so a saturated filter costs time but never changes the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from starloom.functions.predicates import all_of, holds
from starloom.operators.sizing import get_broadcast_threshold
from starloom.sources.scratch import materialize

_WORDS_PER_BLOCK = 4
_KEYS_PER_BLOCK = 24
_BYTES_PER_BLOCK = 72


def keys_are_hash_compatible(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> bool:
    """Return whether keys that compare equal in a join also hash equally on both sides."""
    left_types, right_types = (df.select(*keys).dtypes for df in (left, right))
    return left_types == right_types and not any(
        "collate" in dtype for _, dtype in left_types
    )


def split_by_bloom_filter(
    df: DataFrame, *key_dfs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match one of ``key_dfs`` and rows that match none.

    All columns of a key DataFrame form its key and are named as in ``df``. Each output rescans ``df``.
    """
    max_blocks = get_broadcast_threshold(df.sparkSession) // _BYTES_PER_BLOCK
    if max_blocks < 1 or not all(
        keys_are_hash_compatible(df, key_df, key_df.columns) for key_df in key_dfs
    ):
        return df, df.limit(0)
    bit_masks = {
        f"_word_{i}": expr(f"shiftleft(1L, int(shiftright(_digest, {6 * i}) & 63))")
        for i in range(_WORDS_PER_BLOCK)
    }
    all_bits_set = holds(
        all_of(col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items())
    )
    flagged = df.withColumn("_possible", lit(False))
    for key_df in key_dfs:
        num_blocks = min(key_df.count() // _KEYS_PER_BLOCK + 1, max_blocks)
        key_hash = xxhash64(*key_df.columns).alias("_digest")
        block_id = shiftrightunsigned("_digest", 6 * _WORDS_PER_BLOCK) % num_blocks
        words = (bit_or(mask).alias(word) for word, mask in bit_masks.items())
        bloom_filter = materialize(
            key_df.select(key_hash).groupBy(block_id.alias("_block")).agg(*words)
        )
        flagged = (
            flagged.select("*", key_hash)
            .join(broadcast(bloom_filter), block_id == col("_block"), "left")
            .withColumn("_possible", col("_possible") | all_bits_set)
            .drop("_digest", *bloom_filter.columns)
        )
    may_match = col("_possible")
    return flagged.filter(may_match).drop("_possible"), flagged.filter(~may_match).drop(
        "_possible"
    )
