"""Identify the language of texts with a small byte-level convolutional neural network.

The network embeds bytes, applies filters of several widths to a fixed-length window, max-pools
each filter's activations, and maps them to language probabilities with a softmax layer. Each text
is split into as many windows as needed, and their log-probabilities are averaged, weighted by
window length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.llm.arrays import sizes_to_offsets, ranges, row_sums
from gaugebook.llm.shards import annotate
from gaugebook.llm.training import (
    Adam,
    SampleLimits,
    cross_entropy_gradient,
    log_softmax,
    sample_training_data,
)
from gaugebook.llm.words import text_bytes

UNDETERMINED = "und"
WINDOW_BYTES = 128

_PADDING = np.uint8(ord(" "))

# Small enough for a batch's filter activations to fit in the CPU cache.
_WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Network architecture and training hyperparameters."""

    sample: SampleLimits = SampleLimits(rows=4_000, text_bytes=16 << 20)
    embedding_size: int = 8
    filter_widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    steps: int = 600
    batch_windows: int = 48
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ByteNetwork:
    """A trained byte-level CNN. All filters share one matrix, with narrower ones zero-padded."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: list[str], config: LanguageTrainingConfig
    ) -> ByteNetwork:
        """Train on random variable-length crops of the texts, using class-balanced sampling."""
        rng = np.random.default_rng(config.seed)
        languages, label_ids = np.unique(np.array(labels, object), return_inverse=True)
        widths = np.repeat(config.filter_widths, config.filters_per_width)
        fan_in = widths * config.embedding_size
        filter_mask = np.arange(fan_in.max())[:, None] < fan_in
        weights = [
            array.astype(np.float32)
            for array in (
                rng.normal(size=(256, config.embedding_size)),
                rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(fan_in),
                np.zeros(len(fan_in)),
                np.zeros((len(fan_in), len(languages))),
                np.zeros(len(languages)),
            )
        ]
        network = cls(languages.tolist(), *weights)
        optimiser = Adam(weights)
        data, offsets = text_bytes(pc.utf8_lower(texts))
        sampling_probs = 1 / (np.bincount(label_ids)[label_ids] * len(languages))
        for step in range(config.steps if labels else 0):
            batch = rng.choice(len(labels), config.batch_windows, p=sampling_probs)
            text_sizes = offsets[batch + 1] - offsets[batch]
            sizes = np.minimum(
                text_sizes, rng.integers(8, WINDOW_BYTES + 1, len(batch))
            )
            starts = offsets[batch] + rng.integers(0, text_sizes - sizes + 1)
            gradients = network.gradients(
                _build_padded_windows(data, starts, sizes), label_ids[batch]
            )
            gradients[1] *= filter_mask
            optimiser.step(gradients, config.learning_rate * (1 - step / config.steps))
        return network

    @property
    def width(self) -> int:
        """Width of the widest filter, in bytes."""
        return len(self.filters) // self.embedding.shape[1]

    def classify(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        predicted = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            log_probs = self._text_log_probabilities(texts.filter(has_letter))
            predicted[has_letter] = np.array(self.languages, object)[
                log_probs.argmax(axis=1)
            ]
            score[has_letter] = np.exp(log_probs.max(axis=1))
        return {"lang_pred": predicted, "score": score}

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of logits per byte window."""
        *_, activations = self._convolve(windows)
        return self._pool(activations) @ self.output + self.output_bias

    def gradients(self, windows: np.ndarray, label_ids: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean loss for the five weight arrays, in field order."""
        ngrams, patches, activations = self._convolve(windows)
        max_indices = activations.argmax(axis=0), np.arange(len(windows))[:, None]
        pooled = self._pool(activations)
        grad_logits = cross_entropy_gradient(
            pooled @ self.output + self.output_bias, label_ids
        )
        grad_pooled = grad_logits @ self.output.T * (pooled > 0)
        grad_patches = grad_pooled[:, :, None] * self.filters.T
        grad_embedding = np.zeros_like(self.embedding)
        np.add.at(
            grad_embedding,
            ngrams[max_indices].ravel(),
            grad_patches.reshape(-1, grad_embedding.shape[1]),
        )
        grad_filters = np.einsum("wf,wfi->if", grad_pooled, patches[max_indices])
        return [
            grad_embedding,
            grad_filters,
            grad_pooled.sum(0),
            pooled.T @ grad_logits,
            grad_logits.sum(0),
        ]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte n-grams, their embeddings and filter activations, by (position, window)."""
        ngrams = sliding_window_view(windows.T, self.width, axis=0)
        patches = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        shape = (*ngrams.shape[:2], -1)
        return ngrams, patches.reshape(shape), (patches @ self.filters).reshape(shape)

    def _pool(self, activations: np.ndarray) -> np.ndarray:
        return np.maximum(activations.max(axis=0) + self.filter_bias, 0)

    def _text_log_probabilities(self, texts: pa.Array) -> np.ndarray:
        data, offsets = text_bytes(pc.utf8_lower(texts))
        # Overlap windows by width - 1 bytes so the widest filter sees each byte n-gram once.
        stride = WINDOW_BYTES - self.width + 1
        window_counts = -(-np.diff(offsets) // stride)
        starts = ranges(offsets[:-1], window_counts, stride)
        sizes = np.minimum(np.repeat(offsets[1:], window_counts) - starts, WINDOW_BYTES)
        batches = (
            slice(i, i + _WINDOWS_PER_BATCH)
            for i in range(0, len(starts), _WINDOWS_PER_BATCH)
        )
        logits = np.vstack(
            [
                self.logits(_build_padded_windows(data, starts[b], sizes[b]))
                for b in batches
            ]
        )
        window_offsets = sizes_to_offsets(window_counts)
        weighted_sums = row_sums(log_softmax(logits) * sizes[:, None], window_offsets)
        return log_softmax(weighted_sums / row_sums(sizes, window_offsets)[:, None])


def train_language_id(
    labelled_df: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> ByteNetwork:
    """Train on a bounded sample of (doc_id, text, lang) rows with a label and at least one letter."""
    with_letters_df = labelled_df.where(F.col("text").rlike(r"\p{L}"))
    sample_df = sample_training_data(
        with_letters_df, F.col("lang").cast("string"), config.sample
    )
    table = sample_df.toArrow().sort_by(
        [("text_hash", "ascending"), ("label", "ascending")]
    )
    return ByteNetwork.fit(
        table["text"].combine_chunks(), table["label"].to_pylist(), config
    )


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return doc_id, the predicted language `lang_pred` and its probability `score` for each row.

    Texts that are null or contain no letters get "und" with score 0, as do all texts if the network
    had no training data. Ties go to the language that sorts first. Long texts are not truncated,
    and duplicate rows get identical results. Empty input returns no rows, and extra columns are
    ignored regardless of their names.
    """
    return annotate(docs, network.classify, "lang_pred string, score double")


def _build_padded_windows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return one row per slice of `data`, right-padded with spaces to `WINDOW_BYTES`."""
    columns = np.arange(WINDOW_BYTES)
    windows = data.take(starts[:, None] + columns, mode="clip")
    return np.where(columns < sizes[:, None], windows, _PADDING)
