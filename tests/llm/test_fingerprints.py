"""Test scaled MinHash sketches against the exact shingle sets they sample."""

import pytest
from pyspark.sql.functions import lit

from starloom.llm.fingerprints import (
    estimate_containment,
    deserialize_sketch,
    merge_sketches,
    estimate_jaccard,
    build_sketch,
    serialize_sketch,
)
from tests.comparing import create_df, get_physical_plan
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    create_edge_case_documents,
    generate_text,
)


def get_shingles(text):
    words = text.lower().split()
    return {tuple(words[n : n + 5]) for n in range(len(words) - 4)}


def sketch_pair(spark, left_text, right_text, scale):
    pair_df = create_df(spark, [(left_text, right_text)], "one string, other string")
    return pair_df.select(
        *(build_sketch(name, scale).alias(name) for name in pair_df.columns)
    )


@pytest.mark.parametrize(("scale", "error"), [(1, 1e-12), (8, 0.06)])
def test_estimates_are_accurate_for_very_different_text_lengths(spark, scale, error):
    excerpt = f"{LONG_TEXT[-15_000:].upper()} {generate_text(1, 1000)}"
    excerpt_shingles = get_shingles(excerpt)
    full_shingles = get_shingles(LONG_TEXT)
    columns = "one", "other"
    estimates = (
        estimate_containment(*columns),
        estimate_containment(*reversed(columns)),
        estimate_jaccard(*columns),
    )
    expected = [
        len(excerpt_shingles & full_shingles) / len(base)
        for base in (excerpt_shingles, full_shingles, excerpt_shingles | full_shingles)
    ]
    actual = sketch_pair(spark, excerpt, LONG_TEXT, scale).select(*estimates).first()
    assert list(actual) == pytest.approx(expected, abs=error)


def test_sketch_keeps_all_hashes_below_threshold(spark):
    docs_df = documents(spark, [(1, LONG_TEXT)])
    full_sketch, scaled_sketch = docs_df.select(
        build_sketch("text", 1), build_sketch("text")
    ).first()
    assert len(full_sketch) == len(get_shingles(LONG_TEXT))
    assert scaled_sketch == [value for value in full_sketch if value < 2**60 // 8]


@pytest.mark.parametrize("words", [3, 500])
def test_merged_sketches_equal_sketch_of_union(spark, words):
    texts = generate_text(1, words), generate_text(2, words)
    union = sorted(
        {value for sketch in sketch_pair(spark, *texts, 1).first() for value in sketch}
    )
    expected = [value for value in union if value < 2**60 // 64] or union[:1]
    merged_df = sketch_pair(spark, *texts, 64).select(
        merge_sketches("one", "other", scale=64)
    )
    assert merged_df.collect() == [(expected,)]


def test_sketch_serialization_round_trips_for_edge_case_rows(spark):
    sketches_df = create_edge_case_documents(spark).select(
        "text", build_sketch("text").alias("own")
    )
    null_sketch = lit(None).cast("array<bigint>")
    result_df = sketches_df.select(
        "*",
        deserialize_sketch(serialize_sketch("own")),
        estimate_jaccard("own", "own"),
        estimate_containment("own", null_sketch),
    )
    assert "Python" not in get_physical_plan(result_df)
    for (
        text,
        sketch,
        deserialized,
        self_similarity,
        null_containment,
    ) in result_df.collect():
        assert sketch == deserialized and self_similarity == 1
        assert bool(sketch) == bool((text or "").strip()) == (null_containment == 0)
    assert documents(spark, []).select(build_sketch("text")).collect() == []
