"""An exact Jaccard self-join on word shingles, using a token-group matrix.

The index follows Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021).

1. Documents are deduplicated by shingle set, keeping the first as the representative. Sets with
   too many tokens unique to them are filtered out: they cannot meet the threshold with any group.
2. The rest are partitioned into bounded-size *groups* of similar sets, and each group's token
   union is stored. The (token, group) entries of those unions form the matrix.
3. Every member looks up its rarest tokens in the matrix. Groups that contain none of them, or
   whose members all fail the size filter, are pruned.
4. For each remaining group, the member's overlap with the union gives an upper bound on its
   similarity to any set in the group. The group is verified only if that bound meets the threshold.

No step drops a matching pair. Shingles are compared by 64-bit hashes, and sets by 128-bit hashes.
High-frequency tokens are salted in step 1, pre-aggregated in step 3, and sort last in rarest-first
order. Joins on a token are inner joins, so adaptive query execution can split skewed partitions.
"""

import struct
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    size,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from starloom.functions.aggregates import total
from starloom.llm.documents import (
    ROW_KEY_TYPE,
    apply_dedup_decisions,
    build_row_key,
    text_bytes,
)
from starloom.llm.token_groups import Group, Similarity, find_connected_sets
from starloom.llm.workers import batch_by_weight, map_rows
from starloom.operators.components import with_component
from starloom.operators.joins import lookup
from starloom.operators.stacking import union_by_name
from starloom.session import shuffle_partitions
from starloom.sources.scratch import materialize

MAX_GROUP_MEMBERS = 256

_MAX_GROUP_TOKENS = 400_000
_TOKENS_PER_BATCH = 250_000
_CELLS_PER_ROW = 2048
_PREFILTER_MARGIN = Fraction(1, 10)
# Up to this many pairs per group, the groups that share a token are compared exhaustively.
_HOT_TOKEN_THRESHOLD = 16
_SIGNATURE_COLUMNS = ["set_key", "set_check"]


class JaccardJoin:
    """A similarity index over a table of documents, built and materialized on construction.

    A null or blank text has no shingles and matches nothing, not even another such text. A text
    shorter than the shingle size is a single shingle. Null ids sort last, and duplicate rows get
    the same result. Other columns are ignored, and an empty table gives empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        group_members: int = MAX_GROUP_MEMBERS,
    ):
        self._docs, self._similarity = docs, similarity
        texts = docs.select(build_row_key().alias("handle"), text_bytes().alias("text"))
        self._profiles = materialize(_profiles(texts, similarity))
        self._sets = materialize(_deduplicate_sets(self._profiles))
        candidate_sets = materialize(_prefilter_sets(self._sets, texts, similarity))
        self._groups = materialize(
            _groups(candidate_sets, texts, similarity, group_members)
        )
        self._keys = materialize(_build_search_keys(self._groups, similarity))

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (min connected id)."""
        component_id = col("root.doc_id").alias("component_id")
        return self._rooted().select("handle.doc_id", "n_shingles", component_id)

    def deduplicated(self) -> DataFrame:
        """Return the row with the smallest id in each connected component, with all its columns."""
        decisions = (
            self._rooted()
            .groupBy("handle", (col("handle") == col("root")).alias("kept"))
            .agg(F.count("*").alias("repeats"))
        )
        return apply_dedup_decisions(self._docs, materialize(decisions))

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``representative_id`` (min id with the same set)."""
        representative_id = col("first.doc_id").alias("representative_id")
        return self._represented().select("handle.doc_id", representative_id)

    def pairs(self) -> DataFrame:
        """Return distinct matching representative pairs: ``left_id``, ``right_id``, ``similarity``.

        The output is inherently quadratic in the number of near-duplicates; ``components`` is not.
        """
        keys = self._keys.withColumn("family", col("group"))
        multi_member = self._groups.filter(size("members") > 1)
        self_pairs = multi_member.select(
            col("group").alias("query"), col("group").alias("target")
        )
        edges = map_rows(
            self._side_by_side(
                _find_candidate_pairs(keys).union(self_pairs),
                ["query_members", "target_members"],
            ),
            partial(_emit_member_edges, self._similarity),
            f"one {ROW_KEY_TYPE}, other {ROW_KEY_TYPE}, similarity double",
        )
        endpoints = least("one", "other").alias("left"), greatest("one", "other").alias(
            "right"
        )
        id_cols = (
            col(f"{side}.doc_id").alias(f"{side}_id") for side in ("left", "right")
        )
        return (
            edges.select(*endpoints, "similarity")
            .distinct()
            .select(*id_cols, "similarity")
        )

    def _represented(self) -> DataFrame:
        duplicated_sets = self._sets.filter(col("rows") > 1).select(
            *_SIGNATURE_COLUMNS, "first"
        )
        rows = lookup(self._profiles, duplicated_sets, _SIGNATURE_COLUMNS)
        return rows.withColumn("first", coalesce("first", "handle"))

    def _rooted(self) -> DataFrame:
        """Label each row with its component's min row key. Groups are internally connected."""
        groups = self._groups.select("group", "members")
        groups = with_component(groups, "group", self._connecting_links(), "component")
        roots = groups.groupBy("component").agg(
            F.min(array_min("members")).alias("root")
        )
        members = lookup(groups, roots, ["component"]).select(
            explode("members").alias("first"), "root"
        )
        non_root_members = materialize(members.filter(col("first") != col("root")))
        rows = lookup(self._represented(), non_root_members, ["first"])
        return rows.withColumn("root", coalesce("root", "first"))

    def _connecting_links(self) -> DataFrame:
        """Return a subset of the edges between groups that preserves connected components.

        Groups known to be connected form a cluster (``family``) and are never compared again.
        Clusters that share a hot token are first compared with one hub group, which merges many
        near-duplicates at linear cost. This repeats while it reduces the hot-token pair count; the
        more pairs per group, the more stalled attempts are allowed. All remaining candidate pairs
        are then verified.
        """
        keys = self._keys.withColumn("family", col("group"))
        edge_dfs = []
        prev_num_pairs, stalled_attempts = float("inf"), 0
        for attempt in count():
            hot_tokens = materialize(_find_hot_tokens(keys, attempt))
            num_entries, num_pairs = hot_tokens.agg(
                total("groups"), total("pairs")
            ).first()
            stalled_attempts += num_pairs > prev_num_pairs / 2
            if num_pairs <= num_entries * _HOT_TOKEN_THRESHOLD ** (
                stalled_attempts + 1
            ):
                break
            non_hub_keys = keys.join(hot_tokens, "token").filter(
                col("family") != col("hub_family")
            )
            by_cluster_and_hub = non_hub_keys.groupBy(
                "family", "hub_family", col("hub").alias("target")
            )
            hub_candidates = by_cluster_and_hub.agg(
                max_by("group", "reach").alias("query")
            )
            hub_edges = materialize(self._linked_groups(hub_candidates))
            edge_dfs.append(hub_edges.select("query", "target"))
            keys = materialize(_merge_clusters(keys, hub_edges))
            prev_num_pairs = num_pairs
        return union_by_name(
            [*edge_dfs, self._linked_groups(_find_candidate_pairs(keys))]
        )

    def _linked_groups(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates whose ``query`` and ``target`` groups have matching members."""
        group_pairs = self._side_by_side(candidates, candidates.columns)
        return map_rows(
            group_pairs,
            partial(_emit_group_edges, self._similarity),
            candidates.schema.toDDL(),
        )

    def _side_by_side(self, candidates: DataFrame, extra_cols: list[str]) -> DataFrame:
        """Return each pair's query union and bits, target union and bits, and ``extra_cols``."""
        joined = pair_ids = materialize(candidates)
        for side in ("query", "target"):
            side_cols = (
                col(name).alias(f"{side}_{name}")
                for name in ("members", "union", "bits")
            )
            groups = self._groups.select(col("group").alias(side), *side_cols)
            joined = joined.join(
                lookup(groups, pair_ids.select(side), [side], "semi"), side
            )
        joined = joined.select(
            "query_union", "query_bits", "target_union", "target_bits", *extra_cols
        )
        # Skew join splitting can leave many small partitions, and each Python task has a fixed cost.
        return joined.coalesce(shuffle_partitions(joined.sparkSession))


def _profiles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each row's shingle count, set signature and minimum token (``anchor``)."""

    def profile_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row_key, text in rows:
            tokens = similarity.tokens(text)
            yield row_key, len(tokens), *_compute_signature(tokens), int(
                tokens[:1].sum()
            )

    profile_schema = "n_shingles long, set_key long, set_check long, anchor long"
    return map_rows(texts, profile_rows, f"handle {ROW_KEY_TYPE}, {profile_schema}")


def _compute_signature(tokens: np.ndarray) -> tuple[int, int]:
    return struct.unpack("<qq", xxh3_128_digest(tokens))


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    sets = profiles.filter(col("n_shingles") > 0).groupBy(
        *_SIGNATURE_COLUMNS, "n_shingles", "anchor"
    )
    return sets.agg(F.min("handle").alias("first"), F.count("*").alias("rows"))


def _prefilter_sets(
    sets: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the sets that share enough tokens with other sets to possibly have a match.

    Two matching sets, the larger of size n, share at least threshold * n tokens. If at most a
    fraction ``threshold - margin`` is dropped from the end of each, both prefixes still contain the
    first margin * n of those. So counting only prefix tokens, over all documents, gives a filter
    with no false negatives.
    """
    margin = min(_PREFILTER_MARGIN, similarity.threshold)
    emit_entries = partial(
        _emit_prefix_entries, similarity, similarity.threshold - margin
    )
    # A retried task must form the same batches, or salted entries would no longer match.
    sorted_texts = texts.sortWithinPartitions("handle.variant").select("text")
    prefixes = map_rows(
        sorted_texts, emit_entries, "token array<long>, set_key array<long>"
    )
    entries = prefixes.select(inline(arrays_zip("token", "set_key")))
    token_window = Window.partitionBy("token")
    is_shared = F.min("set_key").over(token_window) < F.max("set_key").over(
        token_window
    )
    shared_entries = entries.select("set_key", is_shared.alias("shared")).filter(
        "shared"
    )
    has_min_overlap = (
        col("count") * margin.denominator >= col("n_shingles") * margin.numerator
    )
    candidate_sets = sets.join(
        shared_entries.groupBy("set_key").count(), "set_key"
    ).filter(has_min_overlap)
    return candidate_sets.select(col("first").alias("handle"), "n_shingles", "anchor")


def _emit_prefix_entries(
    similarity: Similarity, tail: Fraction, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield the (token, set key) entries of all prefixes as parallel arrays, batch by batch.

    A token that occurs more than once in a batch is known to be shared. Its entries are salted so
    they only match each other, and one unsalted sentinel entry (set key 0) marks the token as
    shared for the other batches.
    """

    def iter_prefixes() -> Iterator[tuple[int, np.ndarray]]:
        for (text,) in rows:
            tokens = similarity.tokens(text)
            suffix_length = len(tokens) * tail.numerator // tail.denominator
            yield _compute_signature(tokens)[0], tokens[: len(tokens) - suffix_length]

    for batch in map(
        dict,
        batch_by_weight(
            iter_prefixes(), lambda item: len(item[1]) + 1, _TOKENS_PER_BATCH
        ),
    ):
        set_keys = np.fromiter(batch, np.int64)
        tokens = np.concatenate(list(batch.values()))
        order = np.argsort(tokens)
        tokens, entry_set_keys = (
            tokens[order],
            np.repeat(set_keys, list(map(len, batch.values())))[order],
        )
        duplicate_indices = np.flatnonzero(tokens[1:] == tokens[:-1])
        sentinels = np.unique(tokens[duplicate_indices])
        tokens[
            np.union1d(duplicate_indices, duplicate_indices + 1)
        ] ^= np.bitwise_xor.reduce(set_keys)
        entries = np.append(tokens, sentinels), np.append(
            entry_set_keys, np.zeros_like(sentinels)
        )
        split_indices = range(_CELLS_PER_ROW, len(entries[0]), _CELLS_PER_ROW)
        yield from zip(*(np.split(column, split_indices) for column in entries))


def _groups(
    candidate_sets: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    max_members: int,
) -> DataFrame:
    """Partition sets into groups. Similar sets are likely to share a minimum token (``anchor``).

    Sets with the same anchor are hashed into bounded-size buckets (``cohort``), and each connected
    component within a bucket becomes a group.
    """
    load_factor = greatest(
        F.count("*") / max_members, F.sum("n_shingles") / _MAX_GROUP_TOKENS
    )
    bucket_counts = candidate_sets.groupBy("anchor").agg(
        ceil(load_factor).alias("cohorts")
    )
    with_counts = lookup(
        candidate_sets, bucket_counts.filter(col("cohorts") > 1), ["anchor"]
    )
    bucket_id = xxhash64(
        "anchor", pmod(xxhash64("handle"), coalesce("cohorts", lit(1)))
    )
    bucketed = lookup(
        texts,
        with_counts.select("handle", bucket_id.alias("cohort")),
        ["handle"],
        "inner",
    )

    def build_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, bucket_rows in groupby(rows, itemgetter(2)):
            key_by_text = {text: row_key for row_key, text, _ in bucket_rows}
            row_keys, sets = list(key_by_text.values()), list(
                map(similarity.tokens, key_by_text)
            )
            for component in find_connected_sets(sets, similarity):
                group = Group.of([sets[i] for i in component])
                yield [row_keys[i] for i in component], int(
                    group.sizes.min()
                ), *group.pack()

    groups = map_rows(
        bucketed.repartition("cohort").sortWithinPartitions("cohort", "handle"),
        build_groups,
        f"members array<{ROW_KEY_TYPE}>, smallest long, union array<long>, bits binary",
    )
    return groups.withColumn("group", monotonically_increasing_id())


def _build_search_keys(groups: DataFrame, similarity: Similarity) -> DataFrame:
    """Select the matrix entries used as join keys between groups; see ``Group.search_keys``."""
    matrix = groups.select("group", explode("union").alias("token"))
    token_counts = materialize(matrix.groupBy("token").count().filter(col("count") > 1))
    shared_col = collect_list(F.struct("token", "count")).alias("shared")
    shared_tokens = matrix.join(token_counts, "token").groupBy("group").agg(shared_col)
    candidate_groups = groups.join(shared_tokens, "group").filter(
        similarity.reaches(size("shared").cast("long"), col("smallest"))
    )

    def select_keys(rows: Iterator[tuple]) -> Iterator[tuple]:
        for group_id, union, bits, tokens, counts in rows:
            group = Group.unpack(union, bits)
            frequencies = np.ones(len(union), np.int64)
            frequencies[np.searchsorted(union, tokens)] = counts
            keys = group.search_keys(frequencies, similarity.threshold)
            yield group_id, int(group.sizes.min()), *keys

    group_keys = map_rows(
        candidate_groups.select(
            "group", "union", "bits", "shared.token", "shared.count"
        ),
        select_keys,
        "group long, smallest long, token array<long>, reach array<long>, listed array<boolean>",
    )
    return group_keys.select(
        "group", "smallest", inline(arrays_zip("token", "reach", "listed"))
    )


def _find_hot_tokens(keys: DataFrame, attempt: int) -> DataFrame:
    """Find the tokens that would generate many group pairs, and pick a ``hub`` group for each.

    The first attempt picks the group with the largest ``reach``. Later attempts pick by hash.
    """
    sort_key = xxhash64("group", lit(attempt)) if attempt else -col("reach")
    hub = when(col("listed"), F.struct(sort_key.alias("draw"), "group", "family"))
    cluster_stats = keys.groupBy("token", "family").agg(
        F.count("*").cast("double").alias("groups"),
        F.count(hub).alias("listed"),
        F.min(hub).alias("hub"),
    )
    num_groups = col("groups")
    num_indexed = col("listed")
    token_stats = cluster_stats.groupBy("token").agg(
        F.sum(num_groups).alias("groups"),
        (
            F.sum(num_groups) * F.sum(num_indexed) - F.sum(num_groups * num_indexed)
        ).alias("pairs"),
        F.min("hub")["group"].alias("hub"),
        F.min("hub")["family"].alias("hub_family"),
    )
    return token_stats.filter(col("pairs") > _HOT_TOKEN_THRESHOLD * num_groups)


def _merge_clusters(keys: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge each cluster that matched a hub into that hub's cluster."""
    cluster_mapping = edges.groupBy("family").agg(F.min("hub_family").alias("joined"))
    mapped_keys = lookup(keys, cluster_mapping, ["family"])
    return mapped_keys.withColumn("family", coalesce("joined", "family")).drop("joined")


def _find_candidate_pairs(keys: DataFrame) -> DataFrame:
    """Return the (query, target) pairs of groups in different clusters that share a token.

    The query holds the larger set of a match, so only the target's indexed (``listed``) tokens
    count, and the size filter must pass in both directions. Joining at the cluster level first
    avoids generating pairs within a cluster.
    """
    queries = keys.selectExpr(
        "token",
        "group AS query",
        "family AS own",
        "smallest AS own_smallest",
        "reach AS own_reach",
    )
    targets = keys.filter("listed").withColumnRenamed("group", "target")
    cluster_bounds = targets.groupBy("token", "family").agg(
        F.min("smallest").alias("smallest"), F.max("reach").alias("reach")
    )
    size_filter = expr("smallest <= own_reach AND own_smallest <= reach")
    cluster_matches = (
        queries.join(materialize(cluster_bounds), "token")
        .filter("own != family")
        .filter(size_filter)
    )
    pairs = (
        cluster_matches.drop("smallest", "reach")
        .join(targets, ["token", "family"])
        .filter(size_filter)
    )
    return pairs.select("query", "target").distinct()


def _emit_group_edges(similarity: Similarity, rows: Iterator[tuple]) -> Iterator[tuple]:
    return (
        candidate
        for candidate, (query_indices, _, _) in _opened(similarity, rows)
        if len(query_indices)
    )


def _emit_member_edges(
    similarity: Similarity, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for (query_members, target_members), edges in _opened(similarity, rows):
        for query_index, target_index, score in zip(
            *(column.tolist() for column in edges)
        ):
            if query_members[query_index] != target_members[target_index]:
                yield query_members[query_index], target_members[target_index], score


def _opened(similarity: Similarity, rows: Iterator[tuple]) -> Iterator[tuple]:
    for row in rows:
        query = Group.unpack(*row[:2])
        target = Group.unpack(*row[2:4])
        yield row[4:], query.links_to(target, similarity)
