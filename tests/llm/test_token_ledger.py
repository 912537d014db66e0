"""Test that incremental totals match a full recount and that each batch is applied exactly once."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import raise_error
from tokenizers import Tokenizer

from starloom.llm.token_ledger import TokenLedger, count_tokens, count_words
from starloom.llm.tokenizing import TokenizerFile
from tests.comparing import to_multiset, create_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_edge_case_documents,
    tokenizer_file,
    with_conflicting_columns,
)

TOKEN_COUNT_SCHEMA = "doc_id bigint, source string, lang string, tokenizer_version string, n_tokens bigint"


def ids(spark, *doc_ids):
    return with_conflicting_columns(create_df(spark, zip(doc_ids), "doc_id bigint"))


def expected_token_totals(rows):
    doc_counts, token_counts = Counter(), Counter()
    for _, *group_key, count in rows:
        doc_counts[tuple(group_key)] += 1
        token_counts[tuple(group_key)] += count or 0
    return to_multiset(
        (*group_key, doc_counts[group_key], token_counts[group_key])
        for group_key in doc_counts
    )


def test_totals_match_full_recount_after_every_batch(spark):
    rng, ledger, current_rows = random.Random(1), TokenLedger(spark), []
    column_values = [
        [None, *range(12)],
        [None, "web"],
        ["en", "de"],
        ["v1", "v2"],
        [None, 0, 3, 8],
    ]
    for batch in range(4):
        upserts = [tuple(map(rng.choice, column_values)) for _ in range(12)]
        deleted_ids = rng.choices([*column_values[0], 404], k=3)
        assert ledger.commit(
            str(batch),
            create_df(spark, upserts, TOKEN_COUNT_SCHEMA),
            ids(spark, *deleted_ids),
        )
        upsert_keys = {(row[0], row[3]) for row in upserts}
        current_rows = [
            r
            for r in current_rows
            if r[0] not in deleted_ids and (r[0], r[3]) not in upsert_keys
        ] + upserts
        assert to_multiset(ledger.totals()) == expected_token_totals(current_rows)
        if batch == 1:
            ledger.compact()


def test_commits_are_idempotent_and_atomic(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.totals().isEmpty()
    initial_df = create_df(
        spark,
        [(1, "web", "en", "v1", 5), (2, "web", "de", "v1", 7)],
        TOKEN_COUNT_SCHEMA,
    )
    ledger.commit("load", initial_df)
    with pytest.raises(Exception, match="lost"):
        ledger.commit(
            "fix", initial_df.withColumn("n_tokens", raise_error("lost").cast("bigint"))
        )
    assert ledger.commit(
        "fix",
        create_df(spark, [(1, "web", "en", "v1", 4)], TOKEN_COUNT_SCHEMA),
        ids(spark, 2),
    )

    reopened = TokenLedger(spark, str(tmp_path))
    assert not reopened.commit("load", initial_df)
    assert reopened.commit("nothing", initial_df.limit(0))
    assert reopened.totals().collect() == [("web", "en", "v1", 1, 4)]
    deltas_df = reopened.entries().filter("batch_id = 'fix'")
    assert to_multiset(deltas_df["doc_id", "n_documents", "n_tokens"]) == to_multiset(
        [(1, 0, -1), (2, -1, -7)]
    )


def test_subtotals_never_mix_tokenizer_versions(spark):
    rows = [
        (1, "web", "en", "v1", 5),
        (2, None, "de", "v1", 7),
        (1, "web", "en", "v2", 9),
    ]
    ledger = TokenLedger(spark)
    ledger.commit("load", create_df(spark, rows, TOKEN_COUNT_SCHEMA))
    totals_df = ledger.rollup().filter("all_sources AND all_langs")
    assert dict(totals_df["tokenizer_version", "n_tokens"].collect()) == {
        "v1": 12,
        "v2": 9,
    }


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_token_counts_match_reference_tokenizer(spark, name):
    path = tokenizer_file(name)
    reference_tokenizer = Tokenizer.from_file(path)
    tokenizer = TokenizerFile.load(path)
    docs = create_edge_case_documents(spark).selectExpr(
        "*", "'web' AS source", "string(NULL) AS lang"
    )
    ledger = TokenLedger(spark)
    ledger.commit(
        "load", count_tokens(docs, {"bpe": tokenizer.count(), "words": count_words()})
    )
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    token_count = sum(
        len(reference_tokenizer.encode(text, add_special_tokens=False))
        for text in texts
    )
    word_count = sum(len(text.encode().split()) for text in texts)
    expected = [
        ("web", None, "bpe", len(texts), token_count),
        ("web", None, "words", len(texts), word_count),
    ]
    assert to_multiset(ledger.totals()) == to_multiset(expected)
