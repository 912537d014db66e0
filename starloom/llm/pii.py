"""Personal data, found by weak supervision (Ratner et al., "Data Programming", 2016).

Regex, gazetteer and context labelers vote on every candidate span of the corpus. No labels are
needed: expectation-maximization estimates how reliable each labeler is from how they agree, which
turns the votes into probabilities. A logistic span classifier is trained on those, and also sees
a span's shape and surroundings. It adds spans to the base spans, which always stay.

A span is described by a few small integers. Spark counts these descriptions over all documents, and
only the counts, of which there is a fixed number at most, reach the fitting step.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, when

from starloom.llm.documents import sanitize_text
from starloom.llm.pii_labelers import (
    KINDS,
    LABELERS,
    Span,
    find_base_spans,
    find_candidate_spans,
)
from starloom.llm.training import minimize_with_adam, sigmoid
from starloom.llm.workers import map_rows, map_values

SpanFeatures = tuple[int, ...]

# The share of candidates assumed to be personal before any vote is cast.
_PRIOR_LOG_ODDS = np.log(0.3 / 0.7)
# Each labeler starts as if it had been right in 17 of 20 votes, which anchors small corpora.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20
# No labeler is taken to be worse than chance, or beyond doubt.
_RELIABILITY_RANGE = (0.55, 0.99)
_EM_ROUNDS = 200
_STEPS = 300
_RATE = 0.05
_PENALTY = 5.0
# The number of values of each trait: kind, length class, quoted or not, assigned or not.
_FEATURE_CARDINALITIES = (len(KINDS), 4, 2, 2)


@dataclass(frozen=True)
class PiiModel:
    """The estimated reliability of each labeler, and the weights of the span classifier."""

    reliabilities: dict[str, float]
    weights: np.ndarray

    def spans(self, text: Column | str = "text") -> Column:
        """A whole text's (kind, start, end) spans, by start and kind; none if it is null or empty.

        Base spans have one of the ``BASE_KINDS``, and added spans never do.
        """
        spans = "array<struct<kind: string, start: bigint, end: bigint>>"
        return map_values(sanitize_text(text), self.find, spans)

    def redacted(self, text: Column | str = "text") -> Column:
        """The text with each span replaced by its kind, as in ``<EMAIL>``. Null stays null."""

        def mask_all(texts: list[str | None]) -> Iterator[str | None]:
            found = self.find([text or "" for text in texts])
            return (
                _mask_spans(text, spans) if spans else text
                for text, spans in zip(texts, found)
            )

        return map_values(make_valid_utf8(text), mask_all, "string")

    def find(self, texts: list[str]) -> Iterator[list[Span]]:
        """The spans of a batch of texts."""
        accepts = cache(
            lambda seen: _build_feature_matrix(np.array([seen]))[0] @ self.weights > 0
        )
        for text in texts:
            base, others = _collect_spans(text)
            added = [
                span for span in others if accepts(_extract_span_features(text, span))
            ]
            yield sorted(
                base + added, key=lambda span: (span.start, KINDS.index(span.kind))
            )


def fit_pii(docs: DataFrame) -> PiiModel:
    """Fit the labelers' reliabilities and the span classifier on every text of a table.

    Null texts count as empty, repeated rows count again, and other columns are ignored. With no
    candidates at all, the model is a vote among equally reliable labelers.
    """
    texts = docs.select(sanitize_text().alias("text"))
    tallies = map_rows(texts, _tally, "seen array<int>, spans bigint")
    counted = sorted(tallies.groupBy("seen").sum("spans").collect())
    width = len(LABELERS) + len(_FEATURE_CARDINALITIES)
    seen = np.array([row[0] for row in counted], int).reshape(-1, width)
    counts = np.array([row[1] for row in counted], float)
    votes = seen[:, : len(LABELERS)]
    reliabilities = estimate_reliabilities(votes, counts)

    features = _build_feature_matrix(seen)
    beliefs = _compute_posteriors(votes, reliabilities)
    start = np.concatenate(
        [[_PRIOR_LOG_ODDS], _log_odds(reliabilities), [0] * sum(_FEATURE_CARDINALITIES)]
    )
    weights = start.copy()

    def gradients() -> list[np.ndarray]:
        errors = counts * (sigmoid(features @ weights) - beliefs)
        return [errors @ features + _PENALTY * (weights - start)]

    minimize_with_adam([weights], gradients, _STEPS, _RATE)
    names = (labeler.__name__ for labeler in LABELERS)
    return PiiModel(dict(zip(names, reliabilities.tolist())), weights)


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """All rows and columns, with personal data masked. A changed text gets a new ``n_chars``."""
    changes = {"text": model.redacted()}
    if "n_chars" in docs.columns:
        length = F.length(changes["text"]).cast(docs.schema["n_chars"].dataType)
        was_masked = changes["text"] != col("text")
        changes["n_chars"] = when(was_masked, length).otherwise(col("n_chars"))
    return docs.withColumns(changes)


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """By EM, how often each labeler is right, given distinct rows of votes and their counts.

    A lone vote can neither be confirmed nor contradicted, so only rows with several take part.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    cast = counts @ (votes != 0) + _PRIOR_VOTES
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_EM_ROUNDS):
        beliefs = _compute_posteriors(votes, reliabilities)
        right = (counts * beliefs) @ (votes > 0) + (counts * (1 - beliefs)) @ (
            votes < 0
        )
        reliabilities = (right + _PRIOR_RELIABILITY * _PRIOR_VOTES) / cast
        reliabilities = reliabilities.clip(*_RELIABILITY_RANGE)
    return reliabilities


def _compute_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """The probability that a span is personal, for each row of votes."""
    return sigmoid(_PRIOR_LOG_ODDS + votes @ _log_odds(reliabilities))


def _collect_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The base spans, and the candidates that reach beyond what those cover."""
    base, others = find_base_spans(text), list(find_candidate_spans(text))
    if base and others:
        covered = np.zeros(len(text), bool)
        for _, start, end in base:
            covered[start:end] = True
        others = [span for span in others if not covered[span.start : span.end].all()]
    return base, others


def _extract_span_features(text: str, span: Span) -> SpanFeatures:
    kind, start, end = span
    before = text[max(start - 4, 0) : start]
    return (
        *(labeler(text, span) for labeler in LABELERS),
        KINDS.index(kind),
        min((end - start) // 12, 3),
        int(before.endswith(("'", '"'))),
        int(before.rstrip("'\" ").endswith(("=", ":"))),
    )


def _tally(rows: Iterator[tuple]) -> Iterator[tuple]:
    seen: Counter[SpanFeatures] = Counter()
    for (text,) in rows:
        seen.update(
            _extract_span_features(text, span)
            for spans in _collect_spans(text)
            for span in spans
        )
    yield from seen.items()


def _build_feature_matrix(seen: np.ndarray) -> np.ndarray:
    votes = seen[:, : len(LABELERS)]
    traits = seen[:, len(LABELERS) :]
    indicators = (
        np.eye(values)[trait] for values, trait in zip(_FEATURE_CARDINALITIES, traits.T)
    )
    return np.hstack([np.ones((len(seen), 1)), votes, *indicators])


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Replace the spans; overlapping ones become one placeholder, of the first one's kind."""
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += text[done:start], f"<{kind.upper()}>"
        done = max(done, end)
    return "".join([*parts, text[done:]])
