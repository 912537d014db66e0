"""Test PII detection and redaction. All names, numbers, addresses and credentials are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length

from starloom.llm.jobs import personal_data_spans
from starloom.llm.pii import estimate_reliabilities, fit_pii, redact
from starloom.llm.pii_labelers import find_base_spans, find_candidate_spans
from tests.comparing import to_multiset, get_physical_plan
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    create_edge_case_documents,
    generate_text,
)

MASKING_CASES = {
    "Write to é ann.lee@mail.example.org.": "Write to é <EMAIL>.",
    "😀 10.0.0.255 and 4111 1111 1111 1111": "😀 <IP> and <CARD>",
    "Call +1 (555) 010-0199 or 555-010-0123": "Call <PHONE> or <TELEPHONE>",
    "+1 (555) 010-0199 10.20.30.40": "<TELEPHONE> <IP>",
    "Contact ann [at] example [dot] com": "Contact <MAILBOX>",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "<SECRET>"',
    "IBAN DE89 3704 0044 0532 0130 00, SSN 123-45-6789": "IBAN <ACCOUNT>, SSN <SSN>",
    "Then Jane Smith met Dr. Quill Vantor": "Then <NAME> met Dr. <NAME>",
    "They moved to 12 Elm Street.": "They moved to <ADDRESS>.",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "The commit 0123456789abcdef0123456789abcdef fixed 1.2.3.456 in 12 Large Files",
    "See order 1234567812345678 of 2024-01-31 from New York ×÷ ×÷",
    generate_text(1, 500),
]


def expected_base_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        doubled = (
            d * 2 if n % 2 else d for n, d in enumerate(reversed(extract_digits(value)))
        )
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 14 <= len(extract_digits(v)) <= 19 and is_luhn_valid(v),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 10 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [
    *"@.+-_ ()a07٣\n",
    "a@b.c",
    "1.2.",
    "0255",
    "256",
    "+1 555",
    "41111111",
    "11111111",
]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert find_base_spans(text) == expected_base_spans(text)


@pytest.mark.parametrize("run", ["a", "1", "1.", "1 ", "a-", "+1", "A", "a@"])
def test_long_runs_are_searched_in_linear_time(run):
    text = run * 100_000 + " (at) x 1 a@b.c"
    assert ("email", len(text) - 5, len(text)) in find_base_spans(text)
    assert all(span.end <= len(text) for span in find_candidate_spans(text))


def test_em_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.9, 0.75, 0.6])
    true_labels = np.where(rng.random((40_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((40_000, 4)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    estimates = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimates == pytest.approx(reliabilities, abs=0.02)


@pytest.mark.parametrize("copies", [0, 1, 300])
def test_redacts_pii_and_preserves_other_text(spark, copies):
    texts = [*MASKING_CASES, *NON_PII_TEXTS]
    model = fit_pii(documents(spark, enumerate(texts * copies)))
    docs = documents(spark, enumerate(texts)).withColumn("n_chars", length("text"))
    expected = [
        (n, text, len(text))
        for n, text in enumerate([*MASKING_CASES.values(), *NON_PII_TEXTS])
    ]
    assert sorted(redact(docs, model).collect()) == expected


def test_base_spans_are_kept_regardless_of_labeler_votes(spark):
    docs = documents(spark, [(1, LONG_TEXT + " version/1.2.3.4")])
    [(spans,)] = docs.select(fit_pii(docs).spans()).collect()
    assert spans == [("ip", len(LONG_TEXT) + 9, len(LONG_TEXT) + 16)]


def test_edge_case_rows_without_pii_are_unchanged(spark):
    docs = create_edge_case_documents(spark).withColumn("n_chars", col("doc_id"))
    redacted_df = redact(docs, fit_pii(docs))
    assert to_multiset(redacted_df) == to_multiset(docs)
    assert get_physical_plan(redacted_df).count("over_batch(") == 1


def test_job_counts_and_lists_every_base_span(spark, sample_dir):
    data_dir = sample_dir("0.01")
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")["doc_id", "text"].collect()
    )
    rows = personal_data_spans(spark, data_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        expected = expected_base_spans(texts[row.doc_id])
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)
        assert {":".join(map(str, span)) for span in expected} <= set(
            row.spans.split(",")
        )
