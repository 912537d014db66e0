"""Hot key detection: find a frequently joined, broadcastable subset of a large lookup table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, xxhash64

from starloom.operators.sifting import keys_are_hash_compatible
from starloom.operators.sizing import get_broadcast_threshold, measure_table_bytes
from starloom.sources.scratch import materialize

# Below this share of rows, the shuffle savings do not justify scanning the input twice.
_MIN_HOT_KEY_SHARE = 0.15


@dataclass(frozen=True)
class HotKeySubset:
    """The hashes of the hot values of ``key``, and all lookup table rows that match those hashes."""

    key: str
    digests: DataFrame
    table: DataFrame

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into rows whose matches are all in this subset and rows with no match in it."""
        return tuple(
            _join_on_key_hash(df, self.key, self.digests, how)
            for how in ("semi", "anti")
        )

    def fill_in(self, df: DataFrame) -> DataFrame:
        """Left-join this subset to fill the lookup columns, which are still null for hot keys."""
        aliases = {name: f"_popular_{name}" for name in self.table.columns}
        join_condition = col(self.key) == col(aliases[self.key])
        joined = df.join(
            broadcast(self.table.toDF(*aliases.values())), join_condition, "left"
        )
        filled_cols = {
            name: coalesce(name, alias)
            for name, alias in aliases.items()
            if name != self.key
        }
        return joined.withColumns(filled_cols).drop(*aliases.values())


def find_hot_key_subset(
    lookup_df: DataFrame, size_bytes: int, key: str, sample: DataFrame
) -> HotKeySubset | None:
    """Return the lookup subset for a materialized sample's hot keys, or None if not worthwhile."""
    threshold = get_broadcast_threshold(lookup_df.sparkSession)
    if threshold < 0 or not keys_are_hash_compatible(sample, lookup_df, [key]):
        return None
    key_counts = sample.groupBy(xxhash64(key).alias("_digest")).agg(
        count("*").alias("times")
    )
    # Distinct frequencies sum to at most the sample size n, so this collects O(sqrt(n)) rows.
    histogram = dict(key_counts.groupBy("times").count().collect())

    def has_enough_coverage(min_freq: int) -> bool:
        # Leave-one-out estimate: count a sampled row only if its key would be selected without it.
        rows_by_freq = {freq: freq * num_keys for freq, num_keys in histogram.items()}
        covered_rows = sum(
            num_rows for freq, num_rows in rows_by_freq.items() if freq > min_freq
        )
        return covered_rows > _MIN_HOT_KEY_SHARE * sum(rows_by_freq.values())

    if not has_enough_coverage(1):
        return None
    # Reserve half of the broadcast threshold for the key hashes and for larger-than-average rows.
    row_budget, min_freq = lookup_df.count() * threshold / size_bytes / 2, max(
        histogram
    )
    for freq in sorted(histogram, reverse=True):
        if (row_budget := row_budget - histogram[freq]) < 0:
            break
        min_freq = freq
    if not has_enough_coverage(min_freq):
        return None
    key_hashes = materialize(
        key_counts.filter(col("times") >= min_freq).select("_digest")
    )
    hot_df = materialize(_join_on_key_hash(lookup_df, key, key_hashes, "semi"))
    return (
        HotKeySubset(key, key_hashes, hot_df)
        if measure_table_bytes(hot_df) <= threshold
        else None
    )


def _join_on_key_hash(
    df: DataFrame, key: str, key_hashes: DataFrame, how: str
) -> DataFrame:
    broadcast_hashes = broadcast(key_hashes.toDF("_listed_digest"))
    return df.join(broadcast_hashes, xxhash64(key) == col("_listed_digest"), how)
