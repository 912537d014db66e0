"""Test frequent item pairs, one-edit pairs and connected components against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise, product

import pytest

from starloom.operators.baskets import Baskets
from starloom.operators.components import with_component
from starloom.operators.similarity import find_one_edit_pairs
from tests.brute_force import components, within_one_edit
from tests.comparing import to_multiset, create_df


@pytest.mark.parametrize(
    ("min_shared", "block_items"), [(3, 500), (3, 4), (2, 7), (1, 4)]
)
def test_frequent_pairs_match_brute_force(spark, min_shared, block_items):
    rng = random.Random(3)
    sizes = [30, 28, 20, 12, 12, 9, *[1, 2, 3, 4] * 8]
    basket_items = [sorted(rng.sample(range(34), size)) for size in sizes]
    pair_counts = Counter(
        pair for items in basket_items for pair in combinations(items, 2)
    )
    lines = [
        (str(basket_id), item)
        for basket_id, items in enumerate(basket_items)
        for item in items
    ]
    baskets = Baskets(
        create_df(spark, lines + lines[::3], "basket string, item int"), block_items
    )
    pairs_df = baskets.frequent_pairs(min_shared)
    assert to_multiset(pairs_df) == to_multiset(
        (*pair, n) for pair, n in pair_counts.items() if n >= min_shared
    )
    assert dict(baskets.item_counts.collect()) == Counter(item for _, item in lines)
    assert baskets.count() == len(basket_items)


def test_large_baskets_are_counted_without_generating_all_pairs(spark):
    # Generating all item pairs for either large basket would produce five billion rows.
    large_df = spark.range(200_000).selectExpr("id % 2 AS basket", "id div 2 AS item")
    small_df = create_df(
        spark, [(7, 1), (7, 2), (8, 1), (8, 2), (8, 3)], "basket bigint, item bigint"
    )
    pairs_df = Baskets(large_df.union(small_df)).frequent_pairs(3)
    assert to_multiset(pairs_df) == to_multiset([(1, 2, 4), (1, 3, 3), (2, 3, 3)])


def test_one_edit_pairs_match_brute_force(spark, either_size):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé😀", repeat=length)
    ]
    words += ["x" * 300 + suffix for suffix in ("", "a", "ab", "ba")]
    rows = [
        (block, node, word)
        for node, word in enumerate(words)
        for block in {0, node % 3}
    ]
    expected = [
        (block_a, node_a, node_b)
        for (block_a, node_a, word_a), (block_b, node_b, word_b) in combinations(
            rows, 2
        )
        if block_a == block_b and within_one_edit(word_a, word_b)
    ]
    df = create_df(spark, rows, "block int, node int, word string")
    assert to_multiset(
        find_one_edit_pairs(df, ["block"], "node", "word")
    ) == to_multiset(expected)


def test_one_edit_pairs_scale_to_very_long_strings(spark):
    text = "".join(random.Random(5).choices("abcé😀", k=200_000))
    with_substitution = f"{text[:150_000]}x{text[150_001:]}"
    with_deletion = text[:7] + text[8:]
    rows = [
        (0, node, word)
        for node, word in enumerate([text, with_substitution, with_deletion])
    ]
    df = create_df(spark, rows, "block int, node int, word string")
    assert to_multiset(
        find_one_edit_pairs(df, ["block"], "node", "word")
    ) == to_multiset([(0, 0, 1), (0, 0, 2)])


def make_graph_cases():
    rng = random.Random(4)
    return {
        "no edges": [(5, 5)],
        "ordered chain": list(pairwise(range(150))),
        "shuffled chain": list(pairwise(rng.sample(range(100), 100))),
        "hub with the largest id": [(n, 199) for n in range(150)],
        "sparse": [(rng.randrange(200), rng.randrange(200)) for _ in range(130)],
    }


@pytest.mark.parametrize("shape", make_graph_cases())
def test_connected_components_match_brute_force(spark, shape):
    edges = make_graph_cases()[shape]
    result_df = with_component(
        spark.range(200), "id", create_df(spark, edges, "a bigint, b bigint"), "c"
    )
    assert to_multiset(result_df) == to_multiset(components(range(200), edges).items())
