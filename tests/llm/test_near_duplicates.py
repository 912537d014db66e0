"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from starloom.llm import token_groups
from starloom.llm.jobs import near_duplicate_components
from starloom.llm.near_duplicates import JaccardJoin
from starloom.llm.token_groups import Group, Similarity
from starloom.plain_sql import build_standalone_sql
from tests.brute_force import components
from tests.comparing import assert_matches_sql, to_multiset
from tests.llm.corpora import (
    LONG_TEXT,
    connect_documents_db,
    documents,
    create_edge_case_documents,
    generate_text,
)


def get_shingles(text, width):
    words = text.encode().lower().split()
    return {
        tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))
    } - {()}


def find_similar_pairs(texts, similarity):
    shingle_sets = [get_shingles(text, similarity.width) for text in texts]
    return [
        (a, b, len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and len(left & right) >= similarity.threshold * len(left | right)
    ]


def expected_components(texts, similarity=Similarity()):
    roots = components(
        range(len(texts)), (pair[:2] for pair in find_similar_pairs(texts, similarity))
    )
    return to_multiset(
        (n, len(get_shingles(text, similarity.width)), roots[n])
        for n, text in enumerate(texts)
    )


def make_mutated_texts(count):
    """Generate texts by randomly editing earlier ones, so similarities fall on both sides of any threshold."""
    rng = random.Random(3)
    texts = [generate_text(n, 20 + 15 * n).split() for n in range(8)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(6)] = generate_text(
            len(texts), 4
        ).split()[: rng.randrange(4)]
        texts.append(words or ["gone"])
    rng.shuffle(texts)
    return list(map(" ".join, texts))


@pytest.mark.parametrize(
    ("similarity", "members"), [(Similarity(), 4), (Similarity(2, Fraction(1, 2)), 256)]
)
def test_pairs_and_components_match_brute_force(spark, similarity, members):
    texts = make_mutated_texts(220)
    join = JaccardJoin(
        documents(spark, enumerate(texts)).repartition(3), similarity, members
    )
    assert to_multiset(join.components()) == expected_components(texts, similarity)
    representative = dict(join.membership().collect())
    expected = find_similar_pairs(texts, similarity)
    assert all(
        (representative[a] == representative[b]) == (jaccard == 1)
        for a, b, jaccard in expected
    )
    representative_pairs = [
        pair for pair in expected if all(representative[n] == n for n in pair[:2])
    ]
    assert to_multiset(join.pairs()) == to_multiset(representative_pairs)


def test_threshold_and_tokenization_are_exact(spark):
    def make_numbered_words(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    texts = [
        make_numbered_words("a", 104),
        make_numbered_words("A", 84),
        make_numbered_words("b", 104),
        make_numbered_words("b", 83),
        "É x",
        "é x",
        "É\x0b\x0cX",
    ]
    texts += ["É x", "x É", "ha " * 5, "ha " * 50, "ha " * 4]
    rows = sorted(
        JaccardJoin(documents(spark, enumerate(texts))).components().collect()
    )
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 4, 5, 4, 7, 8, 9, 9, 11]


def test_large_clusters_are_connected_without_comparing_all_pairs(spark, monkeypatch):
    base = generate_text(1, 150).split()
    passage = generate_text(2, 60)
    texts = [
        " ".join([*base[: n % 140], f"edit{n}", *base[n % 140 + 1 :]])
        for n in range(400)
    ]
    texts += [f"{passage} {generate_text(n, 13)}" for n in range(10, 210)]
    texts += [
        " ".join([*base, *(f"tail{n}-{k}" for k in range(n % 45))]) for n in range(180)
    ]
    candidate_counts = []
    original_linked_groups = JaccardJoin._linked_groups

    def linked_groups_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_linked_groups(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_linked_groups", linked_groups_spy)
    join = JaccardJoin(documents(spark, enumerate(texts)), group_members=2)
    assert to_multiset(join.components()) == expected_components(texts)
    assert sum(candidate_counts) < 2 * len(texts)


def test_group_is_pruned_when_its_union_cannot_match(monkeypatch):
    query = Group.of([np.arange(10)])
    target = Group.of([np.arange(3, 13), np.arange(4, 14)])
    monkeypatch.delattr(token_groups, "_overlaps")
    assert len(query.links_to(Group.unpack(*target.pack()), Similarity())[0]) == 0


def test_edge_case_rows_are_deduplicated_to_first_row_per_component(spark, as_if_large):
    docs = create_edge_case_documents(spark)
    join = JaccardJoin(docs)
    expected = [
        (1, 1),
        (2, 2),
        (3, 3),
        *[(4, 4)] * 3,
        (None, 4),
        *[(None, None)] * 2,
        (-7, -7),
    ]
    expected += [(2**62 + 1, 9), (9, 9)]
    assert to_multiset(join.components()["doc_id", "component_id"]) == to_multiset(
        expected
    )
    deduplicated_df = join.deduplicated()
    assert deduplicated_df.dtypes == docs.dtypes
    removed_rows = to_multiset(docs["doc_id", "text"]) - to_multiset(
        deduplicated_df["doc_id", "text"]
    )
    assert removed_rows == to_multiset(
        [(4, "Two words"), (None, generate_text(4, 40)), (2**62 + 1, LONG_TEXT)]
    )


def test_empty_table_has_no_components(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    data_dir = sample_dir("0.01")
    sql = build_standalone_sql("near_duplicate_components")
    assert_matches_sql(
        near_duplicate_components(spark, data_dir), connect_documents_db(data_dir), sql
    )
