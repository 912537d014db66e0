"""An exact similarity join at edit distance 1 that avoids all-pairs comparison within a block."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    bit_xor,
    col,
    greatest,
    lead,
    least,
    length,
    lit,
    posexplode,
    split,
    when,
    xxhash64,
)

from starloom.operators.joins import lookup
from starloom.session import shuffle_partitions
from starloom.sources.scratch import materialize


def find_one_edit_pairs(
    df: DataFrame, block_cols: Sequence[str], id_col: str, text_col: str
) -> DataFrame:
    """Return ``block_cols`` and ids ``a`` < ``b`` for strings one insertion or substitution apart.

    ``df`` must be materialized, with ids and strings each unique within a block. Matching strings
    become equal after deleting at most one character from each (symmetric delete), so every string
    is indexed by the hashes of itself and its deletion variants. Strings that share a hash are all
    similar, and their count is bounded by the alphabet size regardless of block size. Candidate
    pairs are then verified. The cost is linear in string length.
    """
    variants = _hash_deletion_variants(df, block_cols, id_col, text_col)
    left, right = (
        variants.withColumnsRenamed({id_col: s, "_gap": f"_gap_{s}"}) for s in "ab"
    )
    candidates = left.join(right.hint("merge"), ["_variant", *block_cols]).filter(
        col("a") < col("b")
    )
    pairs = materialize(
        candidates.select(
            *block_cols, "a", "b", least("_gap_a", "_gap_b").alias("_gap")
        )
    )
    for side in "ab":
        texts = df.select(
            *block_cols, col(id_col).alias(side), col(text_col).alias(f"_text_{side}")
        )
        pairs = lookup(pairs, texts, [*block_cols, side], "inner")
    # A single edit must be at the earlier deletion position, with equal prefixes and suffixes.
    lengths = length("_text_a"), length("_text_b")
    prefix_len = col("_gap")
    suffix_len = greatest(*lengths) - col("_gap") - 1
    return (
        pairs.filter(F.abs(lengths[0] - lengths[1]) <= 1)
        .filter(F.left("_text_a", prefix_len) == F.left("_text_b", prefix_len))
        .filter(F.right("_text_a", suffix_len) == F.right("_text_b", suffix_len))
        .select(*block_cols, "a", "b")
    )


def _hash_deletion_variants(
    df: DataFrame, block_cols: Sequence[str], id_col: str, text_col: str
) -> DataFrame:
    """Compute a ``_variant`` hash of each string with the character at ``_gap`` deleted.

    The last position deletes nothing. The hash is an XOR over (character, position) hashes, so one
    cumulative XOR yields every variant.
    """
    chars = array_append(array_remove(split(text_col, ""), ""), lit(""))
    exploded = df.repartition(
        shuffle_partitions(df.sparkSession), *block_cols, id_col
    ).select(*block_cols, id_col, posexplode(chars).alias("_gap", "_character"))
    deletion_pos = col("_gap")
    char = col("_character")

    def hash_char_at(position: Column) -> Column:
        return when(char != "", xxhash64(char, position)).otherwise(0)

    window = Window.partitionBy(*block_cols, id_col).orderBy(deletion_pos)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    char_hash = hash_char_at(deletion_pos)
    shifted_hash = hash_char_at(deletion_pos - 1)
    prefix_correction = bit_xor(char_hash.bitwiseXOR(shifted_hash)).over(running_window)
    variant_hash = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(prefix_correction)
        .bitwiseXOR(char_hash)
    )
    # Deleting any character in a run of repeats gives the same string, so delete only the last.
    is_run_end = ~char.eqNullSafe(lead(char).over(window))
    hashed = exploded.withColumns({"_variant": variant_hash, "_ends_run": is_run_end})
    return hashed.filter("_ends_run").select("_variant", *block_cols, id_col, "_gap")
