"""Exact co-occurrence counts for item pairs, in baskets of any size.

Generating all pairs in a basket is quadratic, so only baskets up to a size limit are expanded
directly. Larger baskets go through two lossless pruning steps. First, an item below the minimum
support cannot be in a frequent pair. Second, a pair that shares ``n`` baskets must co-occur outside
either item's ``n - 1`` largest baskets (the prefix filter from set-similarity joins). A few huge
baskets, such as a catch-all order number, therefore generate no candidate pairs and are only probed
for candidates found elsewhere. The remaining large baskets are split into blocks of bounded size.
"""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from starloom.operators.joins import enrich, lookup
from starloom.operators.spreading import repartition_by_size
from starloom.session import shuffle_partitions
from starloom.sources.scratch import materialize

_PAIR_COLUMNS = ["item_a", "item_b"]


class Baskets:
    """Baskets built from non-null (``basket``, ``item``) lines, which may contain duplicates.

    Only baskets with at most ``block_items`` lines are collected into a single row.
    """

    def __init__(self, lines_df: DataFrame, block_items: int = 500):
        self._block_items = block_items
        oversized_df = (
            lines_df.groupBy("basket").count().filter(col("count") > block_items)
        )
        large_ids_df = materialize(oversized_df.select("basket"))
        large_df, small_df = (
            lookup(lines_df, large_ids_df, ["basket"], how) for how in ("semi", "anti")
        )
        self._large_count = large_ids_df.count()
        self._in_large = (
            materialize(large_df.distinct()) if self._large_count else lines_df.limit(0)
        )
        self._small = materialize(
            _collect_items(repartition_by_size(small_df, "basket"), "basket").select(
                "items"
            )
        )

    def count(self) -> int:
        """Return the number of baskets."""
        return self._small.count() + self._large_count

    @cached_property
    def item_counts(self) -> DataFrame:
        """Each ``item`` with the ``count`` of baskets that contain it."""
        items_df = self._in_large.select("item").union(
            self._small.select(explode("items"))
        )
        return materialize(items_df.groupBy("item").count())

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return pairs ``item_a`` < ``item_b`` with a ``shared`` basket count >= ``min_support``."""
        if self._large_count:
            counts_df = self._count_with_large_baskets(min_support)
        else:
            counts_df = _count_pairs(
                repartition_by_size(_pairs_within_blocks(self._small), *_PAIR_COLUMNS)
            )
        return counts_df.filter(col("shared") >= min_support)

    def _count_with_large_baskets(self, min_support: int) -> DataFrame:
        infrequent_df = self.item_counts.filter(col("count") < min_support).select(
            "item"
        )
        sizes_df = self._in_large.groupBy("basket").agg(F.count("*").alias("size"))
        frequent_df = lookup(self._in_large, infrequent_df, ["item"], "anti")
        lines_df = materialize(lookup(frequent_df, sizes_df, ["basket"], "inner"))
        rank = row_number().over(
            Window.partitionBy("item").orderBy(desc("size"), "basket")
        )
        ranked_df = lines_df.select("basket", "item", rank.alias("place"))
        skipped_df = materialize(
            ranked_df.filter(col("place") < min_support).drop("place")
        )

        block = pmod(xxhash64("item"), ceil(col("size") / self._block_items))
        prefix_df = lookup(lines_df, skipped_df, ["basket", "item"], "anti").withColumn(
            "block", block
        )
        blocks_df = materialize(_collect_items(prefix_df, "basket", "block"))
        intra_block_df = _pairs_within_blocks(
            self._small.union(_repartition_blocks(blocks_df).select("items"))
        )
        candidates_df = materialize(
            _count_pairs(
                repartition_by_size(
                    intra_block_df.union(_pairs_across_blocks(blocks_df)),
                    *_PAIR_COLUMNS,
                )
            )
        )
        skipped_counts_df = _count_pairs(
            _find_skipped_cooccurrences(candidates_df, skipped_df, lines_df)
        )
        return (
            candidates_df.union(skipped_counts_df)
            .groupBy(*_PAIR_COLUMNS)
            .agg(F.sum("shared").alias("shared"))
        )


def _find_skipped_cooccurrences(
    pairs_df: DataFrame, skipped_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Return a row per pair and basket that contains both items and was skipped for either."""
    skips_df = skipped_df.groupBy("item").agg(collect_list("basket"))
    probes_df = enrich(
        pairs_df,
        *((skips_df.toDF(side, f"{side}_skips"), side) for side in _PAIR_COLUMNS),
    )
    basket_lists = (coalesce(f"{side}_skips", array()) for side in _PAIR_COLUMNS)
    probes_df = probes_df.select(
        *_PAIR_COLUMNS, explode(array_union(*basket_lists)).alias("basket")
    )
    for side in _PAIR_COLUMNS:
        basket_items_df = lines_df.select("basket", col("item").alias(side))
        probes_df = lookup(probes_df, basket_items_df, ["basket", side], "semi")
    return probes_df


def _collect_items(lines_df: DataFrame, *keys: str) -> DataFrame:
    return lines_df.groupBy(*keys).agg(sort_array(collect_set("item")).alias("items"))


def _pairs_within_blocks(blocks_df: DataFrame) -> DataFrame:
    exploded_df = blocks_df.select(
        "items", posexplode("items").alias("place", "item_a")
    )
    later_items = F.slice("items", col("place") + 2, size("items"))
    return exploded_df.select("item_a", explode(later_items).alias("item_b"))


def _pairs_across_blocks(blocks_df: DataFrame) -> DataFrame:
    earlier_block = explode(sequence(lit(0), col("block") - 1)).alias("block")
    probes_df = blocks_df.filter(col("block") > 0).select(
        "basket", col("items").alias("own"), earlier_block
    )
    joined_df = lookup(
        _repartition_blocks(probes_df), blocks_df, ["basket", "block"], "inner"
    )
    pairs_df = joined_df.withColumn("x", explode("own")).withColumn(
        "y", explode("items")
    )
    return pairs_df.select(
        least("x", "y").alias("item_a"), greatest("x", "y").alias("item_b")
    )


def _repartition_blocks(blocks_df: DataFrame) -> DataFrame:
    """Use a fixed partition count so Spark does not coalesce these few rows with high fan-out."""
    return blocks_df.repartition(
        shuffle_partitions(blocks_df.sparkSession), *blocks_df.columns
    )


def _count_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("shared"))
