"""A toxicity classifier: a linear softmax layer over the averaged subword embeddings of a text.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Each word
is represented as a bag of character n-grams, so an unseen inflection or misspelling shares most of
its embeddings with a known word.

Insults make up a tiny part of a text, and a few thousand labels are easy to overfit with spurious
n-grams. Only n-grams significantly associated with the label therefore get their own embedding,
weighted by the strength of that association. All other n-grams map to the zero vector.

Weights scale with the square root of term frequency, so long harmless passages do not mask a few
insults and a single repeated word does not dominate the score.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, count_if, inline, log, when

from starloom.llm.documents import sanitize_text
from starloom.llm.training import SampleLimit, minimize_with_adam, sample_labelled_texts
from starloom.llm.workers import map_rows, map_values
from starloom.sources.scratch import materialize

THRESHOLD = 0.5

_NGRAM_SIZES = range(3, 6)
_BUCKET_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Smooth each average with this many neutral subwords, so one n-gram cannot dominate a short text.
_NEUTRAL_SUBWORDS = 500
# Critical value of the G-test at p = 0.001.
_MIN_G_STATISTIC = 10.83
# An n-gram is counted once per distinct word containing it, which favours stems. Cap the count per
# text so that a single text cannot outweigh many others.
_EVIDENCE_PER_TEXT = 4
_WORD = re.compile(r"[^\W_]+")
_STEPS = 150
_RATE = 0.05
_PENALTY = 1e-4
_VECTOR_SCALE = 50.0


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hash buckets that have an embedding, each with a weight (``emphasis``) from 0 to 1."""

    buckets: np.ndarray
    emphasis: np.ndarray

    def bags(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's n-gram indices into ``buckets`` and their normalized weights."""
        in_vocabulary = np.zeros(1 << _BUCKET_BITS, bool)
        in_vocabulary[self.buckets] = True
        for text in texts:
            ngrams = hash_subwords(text)
            matched, counts = np.unique(
                ngrams[in_vocabulary.take(ngrams)], return_counts=True
            )
            indices = np.searchsorted(self.buckets, matched)
            weights = self.emphasis[indices] * np.sqrt(counts)
            neutral_weight = np.sqrt(len(ngrams) - counts.sum() + _NEUTRAL_SUBWORDS)
            yield indices, weights / (weights.sum() + neutral_weight)


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram embeddings for a vocabulary, with a softmax layer over (clean, toxic)."""

    vocabulary: Vocabulary
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a whole text is toxic. Null and empty texts use only the bias."""
        return map_values(sanitize_text(text), self.probabilities, "double")

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Return the toxicity probability of each text in a batch."""
        bags = self.vocabulary.bags(texts)
        means = np.array(
            [weights @ self.embeddings[indices] for indices, weights in bags]
        )
        return _softmax(means.reshape(-1, len(self.output)) @ self.output + self.bias)[
            :, 1
        ]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    bound: SampleLimit = SampleLimit(),
    dimensions: int = 16,
) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer on a labelled sample limited by ``bound``.

    Every n-gram that passes feature selection gets an embedding. With no labels, the model predicts
    clean for every text; with labels of only one class, it always predicts that class.
    """
    sample_df = materialize(sample_labelled_texts(docs, labels, label, bound))
    vocabulary = _select_toxic_ngrams(sample_df)
    features_df = map_rows(
        sample_df,
        partial(_featurize_sample, vocabulary),
        "draw bigint, label boolean, slots array<int>, shares array<float>",
    )
    table = features_df.toArrow().sort_by("draw")
    indices, weights = (
        table[column].combine_chunks() for column in ("slots", "shares")
    )
    coo_arrays = indices.value_parent_indices(), indices.flatten(), weights.flatten()
    targets = table["label"].to_numpy().astype(int)
    shape = len(vocabulary.buckets), dimensions
    return ToxicityModel(
        vocabulary, *_train(*map(np.asarray, coo_arrays), targets, shape)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows scoring below ``threshold``, unchanged. Each is scored on its text alone."""
    return docs.filter(model.score() < threshold)


def hash_subwords(text: str) -> np.ndarray:
    """Hash the character n-grams of each lower-cased word, including its boundaries, to buckets."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    in_word = _build_word_character_mask().take(codes, mode="clip")
    codes = (codes * in_word + np.uint32(1)) * _HASH_MULTIPLIER
    hashes = codes
    is_valid = np.ones(len(codes), bool)
    ngrams = []
    for size in range(2, _NGRAM_SIZES.stop):
        hashes = ((hashes ^ (hashes >> 15))[:-1] + codes[size - 1 :]) * _HASH_MULTIPLIER
        is_valid = is_valid[:-1] & in_word[size - 2 : -1] if size > 2 else is_valid[:-1]
        if size in _NGRAM_SIZES:
            ngrams.append(hashes[is_valid])
    return np.concatenate(ngrams) >> (32 - _BUCKET_BITS)


@cache
def _build_word_character_mask() -> np.ndarray:
    """Build a word-character mask by code point. The last entry covers all higher code points."""
    return np.array(
        [chr(code_point).isalnum() for code_point in range(0x10000)] + [True]
    )


def _featurize_sample(vocabulary: Vocabulary, rows: Iterator[tuple]) -> Iterator[tuple]:
    rows = list(rows)
    bags = vocabulary.bags([text for _, text, _ in rows])
    for (text_hash, _, label), (indices, weights) in zip(rows, bags):
        yield text_hash, label, indices.astype(np.int32), weights.astype(np.float32)


def _count_ngrams(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Count each n-gram separately in the clean and toxic texts of a partition."""
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    seen = np.zeros(1 << _BUCKET_BITS, bool)
    for _, text, label in rows:
        words = " ".join(set(_WORD.findall(text.lower())))
        ngrams, occurrences = np.unique(hash_subwords(words), return_counts=True)
        counts[int(label), ngrams] += np.minimum(occurrences, _EVIDENCE_PER_TEXT)
        seen[ngrams] = True
    buckets = np.flatnonzero(seen)
    yield buckets, counts[0, buckets], counts[1, buckets]


def _select_toxic_ngrams(sample_df: DataFrame) -> Vocabulary:
    """Select the buckets associated with toxic texts, weighted by their G statistics."""
    text_count, toxic_count = sample_df.agg(count("*"), count_if("label")).first()
    partition_counts_df = map_rows(
        sample_df,
        _count_ngrams,
        "bucket array<bigint>, clean array<int>, toxic array<int>",
    )
    counts_df = (
        partition_counts_df.select(inline(arrays_zip(*partition_counts_df.columns)))
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    clean = col("clean")
    toxic = col("toxic")
    prior = (toxic_count + 0.5) / (text_count + 1)
    g_stat = sum(
        when(
            observed > 0, 2 * observed * log(observed / ((clean + toxic) * p))
        ).otherwise(0.0)
        for observed, p in ((toxic, prior), (clean, 1 - prior))
    )
    selected_df = counts_df.filter(
        (toxic * (1 - prior) > 3 * clean * prior) & (g_stat >= _MIN_G_STATISTIC)
    )
    table = (
        selected_df.select("bucket", g_stat.alias("evidence"))
        .toArrow()
        .sort_by("bucket")
    )
    buckets, g_values = (column.to_numpy() for column in table.columns)
    return Vocabulary(buckets.astype(np.uint32), g_values / g_values.max(initial=1.0))


def _train(
    text_indices: np.ndarray,
    ngram_indices: np.ndarray,
    feature_values: np.ndarray,
    targets: np.ndarray,
    shape: tuple[int, int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimize cross-entropy over a sparse feature matrix in (text, n-gram, value) COO format."""
    rng, (num_ngrams, dimensions) = np.random.default_rng(0), shape
    embeddings = rng.normal(0, 0.01, shape)
    output = rng.normal(0, dimensions**-0.5, (dimensions, 2))
    bias = np.array([1.0, -1.0])
    weights = feature_values * _VECTOR_SCALE
    one_hot_targets = np.eye(2)[targets]

    def sparse_matmul(
        dense: np.ndarray, src: np.ndarray, dst: np.ndarray, size: int
    ) -> np.ndarray:
        sums = [np.bincount(dst, weights * column[src], size) for column in dense.T]
        return np.stack(sums, axis=1)

    def compute_gradients() -> tuple[np.ndarray, ...]:
        # Averaging commutes with the linear layer, so project first and average only two columns.
        logits = (
            sparse_matmul(
                embeddings @ output, ngram_indices, text_indices, len(targets)
            )
            + bias
        )
        errors = (_softmax(logits) - one_hot_targets) / max(len(targets), 1)
        ngram_errors = sparse_matmul(errors, text_indices, ngram_indices, num_ngrams)
        return (
            ngram_errors @ output.T + _PENALTY * embeddings,
            embeddings.T @ ngram_errors + _PENALTY * output,
            errors.sum(axis=0),
        )

    minimize_with_adam([embeddings, output, bias], compute_gradients, _STEPS, _RATE)
    return embeddings * _VECTOR_SCALE, output, bias


def _softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
