"""Salting for shuffle joins with key skew on one or both sides.

Each side splits its rows for a skewed key into salt buckets (slices) and replicates them for every
bucket on the other side, so each pair of rows joins on exactly one pair of salts. All other keys
have a single bucket per side and are not replicated.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from starloom.functions.predicates import all_of
from starloom.session import shuffle_partitions, slice_rows
from starloom.sources.scratch import materialize

Side = Literal["left", "right"]

# Columns added by salting: each key's slice count per side, and each row's pair of salts.
SLICE_COUNT_COLUMNS = {"left": "_left_slices", "right": "_right_slices"}
SALT_COLUMNS = {"left": "_left_salt", "right": "_right_salt"}

_KEY_SAMPLE_FRACTION = 0.01
_SLICES_PER_PARTITION = 4


def sample_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample one side's join keys. The sample affects only partitioning, never the result."""
    return rows.select(*keys).sample(_KEY_SAMPLE_FRACTION, seed=0)


def find_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return the skewed keys with their slice count per side, or None if there are none.

    Both inputs come from ``sample_keys``. A skewed key exceeds a fixed share of its side, so there
    are at most a few per shuffle partition, regardless of table size.
    """
    spark = left.sparkSession
    sides = list(SLICE_COUNT_COLUMNS.values())
    samples = left.select(*keys, lit(SLICE_COUNT_COLUMNS["left"]).alias("_side")).union(
        right.select(*keys, lit(SLICE_COUNT_COLUMNS["right"]))
    )
    key_counts = materialize(
        samples.groupBy(*keys).agg(
            *(count_if(col("_side") == side).alias(side) for side in sides)
        )
    )
    min_slice_size = lit(slice_rows(spark) * _KEY_SAMPLE_FRACTION)
    num_slices = _SLICES_PER_PARTITION * shuffle_partitions(spark)
    slice_sizes, max_counts = key_counts.agg(
        array(*(greatest(F.sum(side) / num_slices, min_slice_size) for side in sides)),
        array(*(coalesce(F.max(side), lit(0)) for side in sides)),
    ).first()
    if all(count <= size for count, size in zip(max_counts, slice_sizes)):
        return None
    slice_counts = {
        side: ceil(col(side) / size).cast("int")
        for side, size in zip(sides, slice_sizes)
    }
    return key_counts.withColumns(slice_counts).filter(greatest(*sides) > 1)


def is_skewed_on_both_sides(skewed_keys: DataFrame) -> bool:
    """Return whether any key is skewed on both sides, making its output far exceed its input."""
    return not skewed_keys.filter(least(*SLICE_COUNT_COLUMNS.values()) > 1).isEmpty()


def with_salts(
    rows: DataFrame,
    side: Side,
    skewed_keys: DataFrame,
    keys: Sequence[str],
    by_content: bool,
) -> DataFrame:
    """Salt one side of a join, adding ``SLICE_COUNT_COLUMNS`` and ``SALT_COLUMNS``.

    Salting by input partition id separates even identical rows and is stable across task retries.
    ``by_content`` also spreads rows within a partition, at the cost of reading every column.
    """
    other_side = "right" if side == "left" else "left"
    aliases = {key: f"_dominant_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    row_hash = F.hash(struct(*(rows[name] for name in rows.columns)).cast("string"))
    salt = spark_partition_id() + (row_hash.cast("bigint") if by_content else 0)
    return (
        rows.join(
            broadcast(skewed_keys.withColumnsRenamed(aliases)), join_condition, "left"
        )
        .drop(*aliases.values())
        .withColumns(
            {name: greatest(name, lit(1)) for name in SLICE_COUNT_COLUMNS.values()}
        )
        .withColumn(
            SALT_COLUMNS[side], pmod(salt, col(SLICE_COUNT_COLUMNS[side])).cast("int")
        )
        .withColumn(
            SALT_COLUMNS[other_side],
            explode(sequence(lit(0), col(SLICE_COUNT_COLUMNS[other_side]) - 1)),
        )
    )
