"""Shared classifier training utilities: a holdout split, bounded sampling and an optimizer."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, isnotnull, length, xxhash64

from starloom.llm.documents import text_bytes, sanitize_text

_NUM_FOLDS = 5
_SAMPLE_SCHEMA = pa.schema(
    {"draw": pa.int64(), "doc_id": pa.int64(), "label": pa.bool_()}
)


@dataclass(frozen=True)
class SampleLimit:
    """Size limits for a classifier's training sample. Scoring still covers every document."""

    documents: int = 20_000
    text_bytes: int = 64 * 1024 * 1024


def held_out() -> Column:
    """Return whether a row is in the 20% holdout set. Rows with a null id are never held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS
    return fold.eqNullSafe(0)


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, label: str, limit: SampleLimit
) -> DataFrame:
    """Sample distinct, untruncated texts with a boolean ``label``, in text hash (``draw``) order.

    Null labels are ignored, and a text with conflicting labels counts as positive. Sampling depends
    only on the texts, so it is deterministic regardless of partitioning.
    """
    targets_df = labels_df.filter(isnotnull(label)).select(
        "doc_id", (col(label) != 0).alias("label")
    )
    text_hash = xxhash64(text_bytes()).alias("draw")
    candidates_df = (
        docs_df.select("doc_id", text_hash, length(text_bytes()).alias("size"))
        .join(targets_df.distinct(), "doc_id")
        .groupBy("draw")
        .agg(*(F.max(column).alias(column) for column in ("doc_id", "label", "size")))
        .orderBy("draw")
        .limit(limit.documents)
    )
    selected, remaining_bytes = [], limit.text_bytes
    for row in candidates_df.collect():
        if row.size <= remaining_bytes:
            selected.append(row.asDict())
            remaining_bytes -= row.size
    sample_df = docs_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected, _SAMPLE_SCHEMA)
    )
    texts_df = docs_df.select("doc_id", text_hash, "text").join(
        broadcast(sample_df), ["doc_id", "draw"]
    )
    return texts_df.select("draw", sanitize_text().alias("text"), "label").distinct()


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


def minimize_with_adam(
    params: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    lr: float,
) -> None:
    """Minimize a loss with Adam and linear learning rate decay, updating ``params`` in place."""
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(1, steps + 1):
        step_size = (
            lr * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for param, m, v, gradient in zip(
            params, first_moments, second_moments, gradient_fn()
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
