"""Shared classifier utilities: bounded sampling of training data and numerical routines."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.distributed.joins import Salting
from gaugebook.folders import materialize, release
from gaugebook.frames import join_null_safe
from gaugebook.llm.shards import DOCUMENT_KEY, text_hash

_SAMPLE_KEY = [*DOCUMENT_KEY, "label"]


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size in bytes of a training sample."""

    rows: int
    text_bytes: int


def sample_training_data(
    docs: DataFrame, labels: DataFrame | Column, limits: SampleLimits
) -> DataFrame:
    """Return a class-balanced sample (doc_id, text_hash, text, label) within `limits`.

    `labels` is a column of `docs`, or a DataFrame (doc_id, label) that is joined without the texts.
    Sampling is hash-based, so the result does not depend on row order or partitioning. Rows with a
    null label or text are dropped, duplicates are removed, and texts are never truncated.
    """
    docs = docs.where("text IS NOT NULL")
    metadata_cols = "doc_id", text_hash(), F.octet_length("text").alias("bytes")
    if isinstance(labels, DataFrame):
        labelled = docs.select(*metadata_cols).join(labels.distinct(), "doc_id")
    else:
        labelled = docs.select(*metadata_cols, labels.alias("label"))
    keys = materialize(labelled.dropna(subset="label").distinct())
    label_counts = materialize(keys.groupBy("label").count())
    rows_per_label = limits.rows / max(1, label_counts.count())
    hash_rank = F.pmod(F.xxhash64(*_SAMPLE_KEY), F.lit(2**53)) / 2**53 * F.col("count")
    sampled = (
        Salting.from_counts(label_counts, ["label"], "count")
        .join(keys, label_counts)
        .where(hash_rank < rows_per_label)
    )
    candidates = (
        sampled.orderBy(hash_rank)
        .limit(limits.rows)
        .select(*_SAMPLE_KEY, "bytes")
        .toArrow()
    )
    release(keys, label_counts)

    within_budget = []
    remaining_bytes = limits.text_bytes
    for size in candidates["bytes"].to_pylist():
        within_budget.append(size <= remaining_bytes)
        remaining_bytes -= size * within_budget[-1]
    selected_keys = docs.sparkSession.createDataFrame(
        candidates.filter(pa.array(within_budget, pa.bool_()))
    )
    texts = docs.select("doc_id", text_hash(), "text")
    sample = join_null_safe(
        texts, F.broadcast(selected_keys.select(_SAMPLE_KEY)), DOCUMENT_KEY, "inner"
    )
    return sample.dropDuplicates(_SAMPLE_KEY)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Return the log-probabilities for each row of logits."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def cross_entropy_gradient(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the gradient of the mean softmax cross-entropy loss with respect to the logits."""
    gradient = np.exp(log_softmax(logits))
    gradient[np.arange(len(labels)), labels] -= 1
    return gradient / len(labels)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the given arrays in place."""

    def __init__(self, weights: list[np.ndarray]) -> None:
        self._state = [
            (array, np.zeros_like(array), np.zeros_like(array)) for array in weights
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (weights, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
