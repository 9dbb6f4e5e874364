"""Score texts for toxicity with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a short vector of latent factors, and each pair of terms in a text
contributes the dot product of their vectors. This captures interactions that a linear model cannot,
such as an insult that is only toxic alongside the name of a group. Terms are words and their stems.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.llm.arrays import (
    sizes_to_offsets,
    distinct_per_row,
    offsets_to_row_ids,
    ranges,
    row_sums,
)
from gaugebook.llm.shards import annotate
from gaugebook.llm.training import SampleLimits, sample_training_data
from gaugebook.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, hash_strings

HASH_BUCKETS = 1 << 22
STEM_CHARS = 5

# Combined L2 norm of the low-salience terms in a text.
_BACKGROUND_NORM = 0.5

# Maximum L2 norm of a text's feature values. The pairwise sum grows with the squared norm, so a
# long passage of salient terms would otherwise dominate and cause exploding gradients.
_MAX_NORM = 4.0

# Initial value of AdaGrad's squared-gradient accumulators, so small gradients give small updates.
_INITIAL_ACCUMULATOR = 1e-2


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters. With `factors=0` the model reduces to logistic regression."""

    sample: SampleLimits = SampleLimits(rows=10_000, text_bytes=32 << 20)
    factors: int = 8
    steps: int = 1_000
    batch_texts: int = 32
    learning_rate: float = 0.4
    weight_decay: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model, whose size is bounded by the number of hash buckets.

    `feature_of` maps a bucket to its feature index, or to -1 if it occurred in fewer than two
    training texts. A term's feature value is the greater of its `salience` and its share of the
    background norm. Each text's feature vector is then clipped to a maximum norm.
    """

    feature_of: np.ndarray
    salience: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        terms: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        config: ToxicityTrainingConfig,
    ) -> FactorizationMachine:
        """Minimise the log loss with AdaGrad on class-balanced mini-batches.

        Each weight update is bounded by the learning rate, regardless of the input. Raises
        FloatingPointError if any weight still ends up non-finite.
        """
        rng = np.random.default_rng(config.seed)
        doc_freq = np.bincount(terms, minlength=HASH_BUCKETS)
        toxic_doc_freq = np.bincount(
            terms[np.repeat(labels, np.diff(offsets))], minlength=HASH_BUCKETS
        )
        buckets = np.flatnonzero(doc_freq > 1)
        bucket_to_feature = np.full(HASH_BUCKETS, -1, np.int32)
        bucket_to_feature[buckets] = np.arange(len(buckets))
        model = cls(
            bucket_to_feature,
            _compute_salience(
                toxic_doc_freq[buckets], doc_freq[buckets], labels.sum(), len(labels)
            ),
            np.zeros(1, np.float32),
            np.zeros(len(buckets), np.float32),
            rng.normal(0, 0.1, (config.factors, len(buckets))).astype(np.float32),
        )
        if len(labels):
            sample_weights = 1 / np.bincount(labels)[labels.astype(int)]
            shape = config.steps, config.batch_texts
            batches = rng.choice(
                len(labels), shape, p=sample_weights / sample_weights.sum()
            )
            accumulators = np.full(
                (1 + config.factors, len(buckets)), _INITIAL_ACCUMULATOR, np.float32
            )
            for step, batch in enumerate(batches):
                sizes = offsets[batch + 1] - offsets[batch]
                inputs = model._inputs(
                    terms[ranges(offsets[batch], sizes)], sizes_to_offsets(sizes)
                )
                learning_rate = config.learning_rate * (1 - step / config.steps)
                model._descend(
                    *inputs,
                    labels[batch],
                    accumulators,
                    learning_rate,
                    config.weight_decay,
                )
        if not all(
            np.isfinite(param).all()
            for param in (model.bias, model.weights, model.factors)
        ):
            raise FloatingPointError("training diverged; lower the learning rate")
        return model

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, assuming equal class priors."""
        return self._forward(*self._inputs(*hash_terms(texts)))[0]

    def _inputs(self, terms: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the feature indices, feature values and per-text offsets of the known terms."""
        features = self.feature_of[terms]
        is_known = features >= 0
        features = features[is_known].astype(np.intp)
        offsets = sizes_to_offsets(is_known)[offsets]
        sizes = np.diff(offsets)
        background = (_BACKGROUND_NORM / np.sqrt(np.maximum(sizes, 1))).astype(
            np.float32
        )
        values = np.maximum(self.salience[features], np.repeat(background, sizes))
        clip_ratio = np.maximum(np.sqrt(row_sums(values**2, offsets)) / _MAX_NORM, 1)
        return features, values / np.repeat(clip_ratio, sizes), offsets

    def _forward(
        self, features: np.ndarray, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return probabilities and per-text factor sums, whose squares give the pairwise terms."""
        logits = self.bias + row_sums(self.weights[features] * values, offsets)
        factor_sums = []
        for factor in self.factors:
            weighted = factor[features] * values
            factor_sums.append(row_sums(weighted, offsets))
            logits += (factor_sums[-1] ** 2 - row_sums(weighted**2, offsets)) / 2
        return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2, factor_sums

    def _descend(
        self,
        features: np.ndarray,
        values: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        accumulators: np.ndarray,
        learning_rate: float,
        weight_decay: float,
    ) -> None:
        probabilities, factor_sums = self._forward(features, values, offsets)
        errors = ((probabilities - labels) / len(labels)).astype(np.float32)
        row_ids = offsets_to_row_ids(offsets)
        linear_grads = errors[row_ids] * values
        term_grads = [linear_grads]
        for factor, factor_sum in zip(self.factors, factor_sums):
            latent = factor[features]
            term_grads.append(
                linear_grads * (factor_sum[row_ids] - latent * values)
                + weight_decay * latent
            )

        self.bias[:] -= learning_rate * errors.sum()
        active_features, inverse = np.unique(features, return_inverse=True)
        for weights, accumulator, term_grad in zip(
            [self.weights, *self.factors], accumulators, term_grads
        ):
            gradient = np.bincount(inverse, term_grad)
            accumulator[active_features] += gradient**2
            weights[active_features] -= (
                learning_rate * gradient / np.sqrt(accumulator[active_features])
            )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> FactorizationMachine:
    """Fit a model on a bounded sample of the documents labelled 1 or 0 in `labels` (doc_id, toxic).

    Rows with a null text or label are dropped. Texts are deduplicated per label, since duplicates
    add no evidence about their words. With no training rows, the model scores every text 0.5.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("boolean").alias("label"))
    sample = sample_training_data(docs, labels, config.sample)
    key_cols = ["text_hash", "label"]
    table = annotate(
        sample.dropDuplicates(key_cols),
        _extract_term_lists,
        "terms array<int>",
        key_cols,
    ).toArrow()
    table = table.sort_by([(name, "ascending") for name in key_cols])
    terms = table["terms"].combine_chunks()
    offsets = sizes_to_offsets(terms.value_lengths().to_numpy())
    is_toxic = table["label"].to_numpy().astype(bool)
    return FactorizationMachine.fit(
        terms.flatten().to_numpy(), offsets, is_toxic, config
    )


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return doc_id, a `score` in [0, 1] and `predicted` (1 if score >= 0.5) for each input row.

    A null or empty text has no terms, so its score depends only on the bias. Long texts are not
    truncated, and each term counts once per text. Duplicate rows get identical scores, empty input
    returns no rows, and other columns are ignored regardless of their names.
    """
    scored = annotate(
        docs, lambda texts: {"score": model.probabilities(texts)}, "score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash buckets of each text's words and stems, with per-text offsets."""
    words = TokenizedTexts.split(texts, ALPHANUMERIC_TABLE)
    stems = pc.utf8_slice_codeunits(words.vocabulary, 0, STEM_CHARS).dictionary_encode()
    hash_arrays = (
        hash_strings(words.vocabulary),
        ~hash_strings(stems.dictionary)[stems.indices],
    )
    buckets = np.concatenate(
        [(hashes % HASH_BUCKETS).astype(np.int32)[words.ids] for hashes in hash_arrays]
    )
    return distinct_per_row(
        np.tile(words.owners, len(hash_arrays)), buckets, len(texts)
    )


def _extract_term_lists(texts: pa.Array) -> dict[str, pa.Array]:
    terms, offsets = hash_terms(texts)
    return {"terms": pa.ListArray.from_arrays(offsets, terms)}


def _compute_salience(
    toxic_doc_freq: np.ndarray, doc_freq: np.ndarray, num_toxic: int, texts: int
) -> np.ndarray:
    """Score from 0 to 1 how far each term's association with the label exceeds chance.

    Association is Dunning's G statistic, and the chance level grows with the number of terms. This
    keeps a few informative words from being diluted in a long text.
    """

    def log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        counts = successes, trials - successes
        return sum(
            count * np.log(np.maximum(count, 1) / np.maximum(trials, 1))
            for count in counts
        )

    split_ll = log_likelihood(toxic_doc_freq, doc_freq) + log_likelihood(
        num_toxic - toxic_doc_freq, texts - doc_freq
    )
    g_statistic = 2 * (split_ll - log_likelihood(num_toxic, texts))
    chance_level = 2 * np.log(len(doc_freq) + 2)
    return (g_statistic**3 / (g_statistic**3 + chance_level**3)).astype(np.float32)
