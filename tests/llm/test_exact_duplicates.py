"""Test block-based exact deduplication against direct comparison of full texts."""

from itertools import product

from pyspark.sql.functions import col

from starloom.llm.exact_duplicates import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    rank_slice,
)
from starloom.llm.jobs import exact_copies
from starloom.plain_sql import build_standalone_sql
from tests.comparing import assert_matches_sql, to_multiset
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    connect_documents_db,
    documents,
    create_edge_case_documents,
)


def expected_duplicate_flags(rows):
    for doc_id, text in rows:
        matching_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        yield doc_id, keep_id, len(matching_ids), doc_id == keep_id


def test_texts_are_duplicates_only_if_all_blocks_match(spark, as_if_large):
    texts = [
        "".join(blocks) for n in range(6) for blocks in product(["ab", "é"], repeat=n)
    ]
    texts += [text + suffix for text in texts[::3] for suffix in ("", "a", "\x00")] + [
        "ababé"
    ] * 300
    rows = list(enumerate(texts))
    assert to_multiset(
        mark_exact_duplicates(documents(spark, rows), block_bytes=2)
    ) == to_multiset(expected_duplicate_flags(rows))


def test_hash_collisions_get_distinct_ranks():
    payload = ("row", 0, 1, 1)
    hashed_values = [(1, b"a"), (1, b"a"), (1, b"b"), (2, b"c"), (3, b"d"), (3, b"e")]
    ranked = [
        row[-2:] for row in rank_slice((*value, *payload) for value in hashed_values)
    ]
    assert [rank for rank, boundary_value in ranked if boundary_value is None] == [
        1,
        1,
        2,
        3,
        4,
        5,
    ]
    assert [boundary_value for _, boundary_value in ranked if boundary_value] == [
        b"a",
        b"b",
        b"d",
        b"e",
    ]


def test_marks_and_deduplicates_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    marked_df = mark_exact_duplicates(docs_df, carry=[col("name")], block_bytes=150_000)
    assert to_multiset(marked_df) == to_multiset(
        (*flags, "extra") for flags in expected_duplicate_flags(EDGE_CASE_ROWS)
    )
    expected_rows = {
        row
        for row, flags in zip(EDGE_CASE_ROWS, expected_duplicate_flags(EDGE_CASE_ROWS))
        if flags[-1]
    }
    deduped_df = drop_exact_duplicates(docs_df, block_bytes=150_000)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_multiset(deduped_df) == to_multiset(
        (*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in expected_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    data_dir = sample_dir("0.01")
    assert_matches_sql(
        exact_copies(spark, data_dir),
        connect_documents_db(data_dir),
        build_standalone_sql("exact_copies"),
    )
