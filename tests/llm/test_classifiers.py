"""Test the quality and toxicity classifiers on held-out labels. Low-quality and toxic texts are synthetic."""

import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from starloom.llm import jobs
from starloom.llm.documents import read_input
from starloom.llm.quality import ChainBatch, fit_quality
from starloom.llm.toxicity import drop_toxic, fit_toxicity, hash_subwords
from starloom.llm.training import SampleLimit, sample_labelled_texts, sigmoid
from tests.comparing import to_multiset, create_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)

INSULTS = ["blockhead", "nincompoop", "dunderpate"]


def generate_low_quality_text(seed, num_words):
    return generate_text(seed, num_words).upper().replace(" ", "!! ")


def generate_toxic_text(seed, insult):
    words = generate_text(seed, 120).split(" ")
    words[10::40] = [insult] * len(words[10::40])
    return " ".join(words)


def create_labelled_documents(spark, texts, labels, label_col):
    labels_df = create_df(spark, enumerate(labels), f"doc_id bigint, {label_col} int")
    return documents(spark, enumerate(texts)), labels_df


def score_texts(spark, model, texts):
    scored_rows = (
        documents(spark, enumerate(texts)).select("doc_id", model.score()).collect()
    )
    return [score for _, score in sorted(scored_rows)]


@pytest.fixture(scope="module")
def quality(spark):
    texts = [
        generate_text(n, 90) if n % 4 else generate_low_quality_text(n, 90)
        for n in range(80)
    ]
    return fit_quality(
        *create_labelled_documents(
            spark, texts, [int(n % 4 > 0) for n in range(80)], "quality"
        )
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    texts = [
        generate_text(n, 120) if n % 4 else generate_toxic_text(n, INSULTS[n % 3])
        for n in range(160)
    ]
    return fit_toxicity(
        *create_labelled_documents(
            spark, texts, [int(n % 4 == 0) for n in range(160)], "toxic"
        )
    )


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    chain_lengths = np.array([1, 4, 0, 6, 2])
    emissions = rng.normal(size=chain_lengths.sum())
    transitions = rng.normal(size=(2, 2))
    expected = []
    for chain in np.split(emissions, np.cumsum(chain_lengths)[:-1]):
        paths = np.array(list(product((0, 1), repeat=len(chain))), int)
        weights = np.exp(
            paths @ chain + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        expected += list(weights @ paths / weights.sum())
    actual = sigmoid(
        emissions
        + sum(ChainBatch(chain_lengths).forward_backward(emissions, transitions))
    )
    assert actual == pytest.approx(expected)


def test_quality_is_length_weighted_mean_of_line_scores(spark, quality):
    mixed_text = generate_text(200, 900) + "\n\n" + generate_low_quality_text(201, 300)
    good_score, bad_score, mixed_score = score_texts(
        spark,
        quality,
        [generate_text(200, 300), generate_low_quality_text(201, 300), mixed_text],
    )
    assert good_score > 0.95 and bad_score < 0.05 and 0.55 < mixed_score < 0.8
    [(line_scores,)] = (
        documents(spark, [(1, mixed_text)]).select(quality.line_scores()).collect()
    )
    assert line_scores[0] > 0.9 and line_scores[-1] < 0.1
    lengths = [len(line) for line in mixed_text.split("\n") if line]
    assert mixed_score == pytest.approx(np.average(line_scores, weights=lengths))


def test_subwords_do_not_cross_word_boundaries():
    assert len(hash_subwords("cat")) == 3 + 2 + 1
    assert sorted(hash_subwords("Cat,  DOG!")) == sorted(
        [*hash_subwords("cat"), *hash_subwords("dog")]
    )
    assert len(hash_subwords("")) == len(hash_subwords(" - ")) == 0


def test_detects_unseen_misspellings(spark, toxicity):
    misspelled_texts = [
        generate_toxic_text(500, word)
        for word in ("blockheaad", "Nincompooops", "dunderpated")
    ]
    assert min(score_texts(spark, toxicity, misspelled_texts)) > 0.5
    assert (
        max(
            score_texts(
                spark, toxicity, [generate_text(n, 120) for n in range(500, 530)]
            )
        )
        < 0.5
    )


def test_detects_insults_at_end_of_long_text(spark, toxicity):
    assert score_texts(spark, toxicity, [LONG_TEXT + " blockhead" * 2000])[0] > 0.5


def test_detects_insults_in_text_ten_times_training_length(spark, toxicity):
    clean_text = generate_text(600, 1200)
    clean_score, toxic_score = score_texts(
        spark, toxicity, [clean_text, " ".join([clean_text, *INSULTS])]
    )
    assert clean_score < 0.5 < toxic_score


def test_vocabulary_covers_large_toxic_lexicon(spark):
    letters = np.random.default_rng(1).choice(list("bfgjkpqvwxyz"), (240, 12))
    lexicon = list(map("".join, letters))
    insults = [[] if n % 4 else lexicon[n // 4 % 8 :: 8] for n in range(192)]
    texts = [
        " ".join([generate_text(n, 30), *words]) for n, words in enumerate(insults)
    ]
    model = fit_toxicity(
        *create_labelled_documents(
            spark, texts, [int(n % 4 == 0) for n in range(192)], "toxic"
        )
    )
    lexicon_hashes = np.unique(hash_subwords(" ".join(lexicon)))
    toxic_only_hashes = np.setdiff1d(
        lexicon_hashes,
        hash_subwords(" ".join(generate_text(n, 30) for n in range(192))),
    )
    assert len(toxic_only_hashes) > 5000
    assert np.isin(toxic_only_hashes, model.vocabulary.buckets).all()


def test_edge_case_rows_get_valid_scores(spark, quality, toxicity):
    docs_df = create_edge_case_documents(spark)
    scored_rows = docs_df.select("text", quality.score(), toxicity.score()).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    for text, quality_score, toxicity_score in scored_rows:
        assert 0 <= quality_score <= 1 and 0 <= toxicity_score < 0.5
        assert quality_score == 0 or text.strip()
    assert to_multiset(drop_toxic(docs_df, toxicity)) == to_multiset(docs_df)


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
@pytest.mark.parametrize(
    "marks",
    [
        [],
        [(1, 0), (2, 0)],
        [(1, None), (None, 1), (4, 0), (4, 1), (4, 1), (9, 0), (404, 1)],
    ],
    ids=["no labels", "only empty texts", "odd labels"],
)
def test_fit_handles_edge_case_labels(spark, fit, marks):
    docs_df = create_edge_case_documents(spark)
    model = fit(docs_df, create_df(spark, marks, "doc_id bigint, mark int"), "mark")
    assert all(0 <= score <= 1 for (score,) in docs_df.select(model.score()).collect())
    assert docs_df.limit(0).select(model.score()).collect() == []


def test_sample_respects_limits_regardless_of_partitioning(spark):
    docs_df, labels_df = create_labelled_documents(
        spark, [generate_text(n % 30, 20) for n in range(90)], [1] * 90, "mark"
    )
    samples = [
        to_multiset(
            sample_labelled_texts(
                docs_df.repartition(n), labels_df, "mark", SampleLimit(documents=12)
            )
        )
        for n in (1, 5)
    ]
    assert samples[0] == samples[1] and list(samples[0].values()) == [1] * 12
    byte_limited_df = sample_labelled_texts(
        docs_df, labels_df, "mark", SampleLimit(text_bytes=1000)
    )
    assert 800 < byte_limited_df.agg(F.sum(octet_length("text"))).first()[0] <= 1000


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")],
)
def test_held_out_recall_is_high_for_both_classes(spark, sample_dir, job, label):
    data_dir = sample_dir("0.1")
    labels_df = read_input(spark, data_dir, "labels")
    scored_pdf = job(spark, data_dir).join(labels_df, "doc_id", "left").toPandas()
    assert len(scored_pdf) == read_input(spark, data_dir, "documents").count()
    assert list(scored_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored_pdf.doc_id
    ]
    for true_class in (0, 1):
        assert (
            scored_pdf[
                scored_pdf.held_out & (scored_pdf[label] == true_class)
            ].predicted
            == true_class
        ).mean() > 0.9


def test_training_labels_exclude_held_out_documents(spark, sample_dir):
    training_labels = jobs.read_training_labels(spark, sample_dir("0.01")).collect()
    assert training_labels and all(
        zlib.crc32(b"%d" % row.doc_id) % 5 for row in training_labels
    )
