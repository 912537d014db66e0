"""Quality classifier that labels lines good or bad with a linear-chain conditional random field.

Each line is scored from its own features and those of the adjacent lines. Forward-backward gives
each line's probability of being good, and a document's quality is the mean of these probabilities,
weighted by line length. No feature depends on a language's vocabulary.

Labels are given per document and inherited by its lines during training. A prior keeps the label
transition cost finite, so a partially bad document gets an intermediate score.
"""

import math
import operator
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from starloom.llm.documents import sanitize_text
from starloom.llm.training import (
    SampleLimit,
    minimize_with_adam,
    sample_labelled_texts,
    sigmoid,
)
from starloom.llm.workers import map_values

THRESHOLD = 0.3

_PROSE_PUNCTUATION = ".,;:'\"()-?"
_SYMBOLS = "".join(
    mark for mark in string.punctuation if mark not in _PROSE_PUNCTUATION
)
_CHARACTER_CLASSES = list(
    map(
        str.encode,
        [string.ascii_uppercase, string.digits, _PROSE_PUNCTUATION, _SYMBOLS],
    )
)
_NUM_FEATURES = len(_CHARACTER_CLASSES) + 9
_STEPS, _RATE, _PENALTY = 120, 0.1, 1.0


class ChainBatch:
    """A batch of line sequences (chains), concatenated for vectorized message passing."""

    def __init__(self, lengths: np.ndarray):
        self.owner = np.repeat(np.arange(len(lengths)), lengths)
        self.after = np.cumsum(lengths)[self.owner] - np.arange(len(self.owner)) - 1
        self.before = lengths[self.owner] - self.after - 1
        self.places = np.stack(
            [self.before >= 0, self.before == 0, self.after == 0]
        ).astype(float)
        self._onward, self._backward = _group_by_depth(self.before), _group_by_depth(
            self.after
        )

    def neighbours(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous and next line's value for each line, or 0 at chain boundaries."""
        return np.roll(values, 1) * (self.before > 0), np.roll(values, -1) * (
            self.after > 0
        )

    def forward_backward(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's forward and backward messages, as log odds of being good."""
        return (
            _pass_messages(emissions, transitions, self._onward, -1),
            _pass_messages(emissions, transitions.T, self._backward, 1),
        )


@dataclass(frozen=True)
class QualityModel:
    """CRF weights for transitions and standardized features of the previous, current and next line.

    ``bias`` has terms for every line, the first line and the last line. ``transitions[a, b]``
    scores a transition from label a to label b, where 1 means good.
    """

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Score the quality of the full text from 0 to 1. Null, empty and blank texts score 0."""
        return map_values(sanitize_text(text), self.qualities, "double")

    def line_scores(self, text: Column | str = "text") -> Column:
        """Return the probability that each non-blank line is good."""
        return map_values(sanitize_text(text), self.marginals, "array<double>")

    def qualities(self, texts: list[str]) -> Iterator[float]:
        """Yield the quality score of each text in a batch."""
        for text, line_probs in zip(texts, self.marginals(texts)):
            lengths = list(map(len, _split_lines(text)))
            yield min(float(line_probs @ lengths) / max(sum(lengths), 1), 1.0)

    def marginals(self, texts: list[str]) -> list[np.ndarray]:
        """Return the per-line marginal probabilities of each text in a batch."""
        features = list(map(measure_lines, texts))
        line_counts = np.array(list(map(len, features)))
        chains = ChainBatch(line_counts)
        emissions = self.evidence(
            (np.concatenate(features) - self.centre) / self.scale, chains
        )
        line_probs = sigmoid(
            emissions + sum(chains.forward_backward(emissions, self.transitions))
        )
        return np.split(line_probs, np.cumsum(line_counts)[:-1])

    def evidence(self, standardized: np.ndarray, chains: ChainBatch) -> np.ndarray:
        """Return emission scores: each line's log odds of being good, ignoring transitions."""
        as_previous, as_current, as_next = self.weights @ standardized.T
        context_scores = (
            chains.neighbours(as_previous)[0] + chains.neighbours(as_next)[1]
        )
        return as_current + context_scores + self.bias @ chains.places


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    bound: SampleLimit = SampleLimit(documents=5_000, text_bytes=16 * 1024 * 1024),
) -> QualityModel:
    """Fit the CRF by maximizing conditional likelihood on a labelled sample limited by ``bound``.

    If there are no labels, the model gives every line a probability of 0.5.
    """
    sample = sample_labelled_texts(docs, labels, label, bound)
    features_col = map_values(sample["text"], _extract_flat_features, "array<float>")
    table = (
        sample.select("draw", "label", features_col.alias("lines"))
        .toArrow()
        .sort_by("draw")
    )
    features = table["lines"].combine_chunks()
    line_counts = np.asarray(features.value_lengths(), int) // _NUM_FEATURES
    line_labels = np.repeat(table["label"].to_numpy().astype(int), line_counts)
    return _train(
        np.asarray(features.flatten()).reshape(-1, _NUM_FEATURES),
        line_labels,
        ChainBatch(line_counts),
    )


def measure_lines(text: str) -> np.ndarray:
    """Return a feature matrix with one row per non-blank line."""
    lines = _split_lines(text)
    features = np.empty((len(lines), _NUM_FEATURES), np.float32)
    seen_lines, previous_words = set(), set()
    for i, line in enumerate(lines):
        words, encoded = line.split(), line.encode()
        unique_words = set(words)
        word_lengths = list(map(len, words))
        features[i] = (
            *(
                (len(encoded) - len(encoded.translate(None, chars))) / len(line)
                for chars in _CHARACTER_CLASSES
            ),
            math.log(len(line)),
            math.log(len(line) / len(words)),
            (word_lengths.count(2) + word_lengths.count(3)) / len(words),
            len(unique_words) / len(words),
            sum(map(operator.eq, words, words[1:])) / len(words),
            len(unique_words & previous_words) / len(unique_words),
            line[0].isupper(),
            line[-1] in ".?!。",
            line in seen_lines,
        )
        seen_lines.add(line)
        previous_words = unique_words
    return features


def _split_lines(text: str) -> list[str]:
    return list(filter(None, map(str.strip, text.split("\n"))))


def _extract_flat_features(texts: list[str]) -> list[np.ndarray]:
    return [measure_lines(text).ravel() for text in texts]


def _group_by_depth(depths: np.ndarray) -> list[np.ndarray]:
    """Group line indices by distance from the start of the pass, skipping depth 0."""
    return np.split(
        np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
    )[1:]


def _pass_messages(
    emissions: np.ndarray,
    transitions: np.ndarray,
    schedule: list[np.ndarray],
    sender_offset: int,
) -> np.ndarray:
    (bad_to_bad, bad_to_good), (good_to_bad, good_to_good) = transitions
    messages = np.zeros(len(emissions))
    for indices in schedule:
        belief = messages[indices + sender_offset] + emissions[indices + sender_offset]
        good_score = np.logaddexp(bad_to_good, belief + good_to_good)
        messages[indices] = good_score - np.logaddexp(bad_to_bad, belief + good_to_bad)
    return messages


def _train(
    features: np.ndarray, line_labels: np.ndarray, chains: ChainBatch
) -> QualityModel:
    parameters = np.zeros((3, _NUM_FEATURES)), np.zeros(3), np.zeros((2, 2))
    if not len(line_labels):
        return QualityModel(
            np.zeros(_NUM_FEATURES), np.ones(_NUM_FEATURES), *parameters
        )
    mean = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0, dtype=float) + 0.05
    model = QualityModel(mean, scale, *parameters)
    standardized = (features - mean) / scale
    successors = np.flatnonzero(chains.before)
    observed_transitions = np.bincount(
        2 * line_labels[successors - 1] + line_labels[successors], minlength=4
    )

    def compute_gradients() -> tuple[np.ndarray, ...]:
        """Return expected minus observed feature counts, plus the Gaussian prior (L2) term."""
        emissions = model.evidence(standardized, chains)
        forward, backward = chains.forward_backward(emissions, model.transitions)
        errors = sigmoid(emissions + forward + backward) - line_labels
        previous_errors, next_errors = chains.neighbours(errors)
        left = (emissions + forward)[successors - 1]
        right = (emissions + backward)[successors]
        pair_scores = np.stack(
            [0 * left, right, left, left + right]
        ) + model.transitions.reshape(4, 1)
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        transition_grad = (pair_scores / pair_scores.sum(axis=0)).sum(
            axis=1
        ) - observed_transitions
        grads = (
            np.stack([next_errors, errors, previous_errors]) @ standardized,
            chains.places @ errors,
            transition_grad.reshape(2, 2),
        )
        return tuple(
            grad + _PENALTY * parameter for grad, parameter in zip(grads, parameters)
        )

    minimize_with_adam(parameters, compute_gradients, _STEPS, _RATE)
    return model
