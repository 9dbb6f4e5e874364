"""Detect licence notices in documents with a trained paragraph classifier.

A multinomial logistic regression over sparse word n-grams assigns each paragraph a licence family
or "unknown". Positive examples are augmented copies of each family's templates. Negative
("unknown") examples are corpus paragraphs, negated grants and grants of fake licences. A
temperature and a bias for "unknown" are calibrated on held-out examples. A paragraph that mentions
several families is classified once per family. A prediction is confirmed if the paragraph also
matches one of that family's templates, including the licence name.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import chain, product
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.llm.arrays import (
    distinct_per_row,
    lookup_sorted,
    offsets_to_row_ids,
    row_sums,
)
from gaugebook.llm.licence_matching import TemplateMatcher, split_paragraphs
from gaugebook.llm.licence_templates import (
    NEGATED_GRANT_TEMPLATES,
    LICENCE_FAMILIES,
    GRANT_TEMPLATES,
    HARD_NEGATIVES,
    LicenceFamily,
)
from gaugebook.llm.shards import annotate
from gaugebook.llm.training import (
    Adam,
    SampleLimits,
    cross_entropy_gradient,
    log_softmax,
    sample_training_data,
)
from gaugebook.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts

UNKNOWN = "unknown"
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.75

_BATCH_PARAGRAPHS = 50_000
_FINDING_SCHEMA = (
    "paragraph: int, family: string, probability: double, similarity: double"
)


@dataclass(frozen=True)
class LicenceTrainingConfig:
    """Training hyperparameters. `sample` limits the corpus text used for the "unknown" class."""

    sample: SampleLimits = SampleLimits(rows=400, text_bytes=2 << 20)
    examples_per_family: int = 200
    unknown_examples: int = 4_000
    steps: int = 100
    learning_rate: float = 0.3
    weight_decay: float = 1e-6
    seed: int = 0


@dataclass(frozen=True)
class NgramFeatures:
    """Feature vocabulary of the word unigrams and bigrams that occur in the templates."""

    words: pa.Array
    pairs: np.ndarray

    @classmethod
    def of(cls, templates: list[str]) -> NgramFeatures:
        words = TokenizedTexts.split(pa.array(templates), ALPHANUMERIC_TABLE)
        bigrams, _ = _encode_bigrams(
            words.ids.astype(np.int64), words.owners, len(words.vocabulary)
        )
        return cls(words.vocabulary, np.unique(bigrams))

    def __len__(self) -> int:
        return len(self.words) + len(self.pairs)

    def encode(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each paragraph's distinct feature ids as a flat array and row offsets."""
        words = TokenizedTexts.split(paragraphs, ALPHANUMERIC_TABLE)
        vocab_indices = (
            pc.index_in(words.vocabulary, self.words).fill_null(-1).to_numpy()
        )
        word_ids = vocab_indices.astype(np.int64)[words.ids]
        row_ids = words.owners
        bigrams, bigram_row_ids = _encode_bigrams(word_ids, row_ids, len(self.words))
        bigram_ids = lookup_sorted(self.pairs, bigrams)
        return distinct_per_row(
            np.concatenate([row_ids[word_ids >= 0], bigram_row_ids[bigram_ids >= 0]]),
            np.concatenate(
                [word_ids[word_ids >= 0], len(self.words) + bigram_ids[bigram_ids >= 0]]
            ),
            len(paragraphs),
        )


@dataclass(frozen=True)
class LicenceClassifier:
    """A trained classifier. The first class is "unknown", and `weights` has one row per class.

    `in_name` is a mask of the bigram features that occur in a licence name.
    """

    classes: list[str]
    templates: TemplateMatcher
    features: NgramFeatures
    in_name: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return the class probabilities for each paragraph."""
        return np.exp(log_softmax(self._logits(*self.features.encode(paragraphs))))

    def scan(self, texts: pa.Array) -> dict:
        """Return the paragraph count and the predicted licence findings for each text."""
        paragraphs, row_ids, first_lines = split_paragraphs(texts)
        findings = [[] for _ in texts]
        for indices in self._candidates(paragraphs):
            candidates = [
                self.templates.readings(paragraphs[i].as_py()) for i in indices
            ]
            indices, candidates = np.repeat(indices, list(map(len, candidates))), [
                *chain(*candidates)
            ]
            batch_probs = self.probabilities(
                pa.array([candidate.text for candidate in candidates])
            )
            for i, candidate, class_probs in zip(indices, candidates, batch_probs):
                family = self.classes[class_probs.argmax()]
                probability = class_probs.max()
                if family != UNKNOWN and probability >= MIN_PROBABILITY:
                    similarity = self.templates.similarity(candidate, family)
                    findings[row_ids[i]].append(
                        (first_lines[i], family, probability, similarity)
                    )
        return {
            "n_paragraphs": np.bincount(row_ids, minlength=len(texts)),
            "findings": findings,
        }

    def _candidates(self, paragraphs: pa.Array) -> Iterator[np.ndarray]:
        """Yield batches of indices of paragraphs that are likely notices or may name a licence."""
        for start in range(0, len(paragraphs), _BATCH_PARAGRAPHS):
            feature_ids, offsets = self.features.encode(
                paragraphs.slice(start, _BATCH_PARAGRAPHS)
            )
            unknown_probs = np.exp(
                log_softmax(self._logits(feature_ids, offsets))[:, 0]
            )
            has_name_bigram = row_sums(self.in_name[feature_ids], offsets) > 0
            if len(
                indices := np.flatnonzero(
                    (1 - unknown_probs >= MIN_PROBABILITY) | has_name_bigram
                )
            ):
                yield start + indices

    def _logits(self, feature_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sums = np.column_stack(
            [row_sums(row[feature_ids], offsets) for row in self.weights]
        )
        return sums * _l2_norm_scale(offsets) + self.bias

    def _fit(
        self, paragraphs: pa.Array, labels: np.ndarray, config: LicenceTrainingConfig
    ) -> None:
        feature_ids, offsets = self.features.encode(paragraphs)
        row_ids = offsets_to_row_ids(offsets)
        optimiser = Adam([self.weights, self.bias])
        for _ in range(config.steps):
            grad_logits = cross_entropy_gradient(
                self._logits(feature_ids, offsets), labels
            )
            grad_sums = (grad_logits * _l2_norm_scale(offsets)).T.copy()
            grad_weights = [
                np.bincount(feature_ids, row[row_ids], len(self.features))
                for row in grad_sums
            ]
            gradients = [
                grad_weights + config.weight_decay * self.weights,
                grad_logits.sum(axis=0),
            ]
            optimiser.step(gradients, config.learning_rate)

    def _calibrated(
        self, paragraphs: pa.Array, labels: np.ndarray
    ) -> LicenceClassifier:
        """Return a copy calibrated by grid search over the temperature and the "unknown" bias."""
        logits = self._logits(*self.features.encode(paragraphs))
        is_unknown = np.arange(len(self.classes)) == 0

        def log_likelihood(params: tuple[float, float]) -> float:
            log_probs = log_softmax(logits / params[0] + params[1] * is_unknown)
            return log_probs[np.arange(len(labels)), labels].sum()

        param_grid = product(np.geomspace(0.5, 4, 13), np.linspace(-3, 3, 13))
        temperature, unknown_bias = max(param_grid, key=log_likelihood)
        bias = self.bias / temperature + unknown_bias * is_unknown
        return replace(self, weights=self.weights / temperature, bias=bias)


def train_licence_classifier(
    docs: DataFrame,
    families: Mapping[str, LicenceFamily] = LICENCE_FAMILIES,
    config: LicenceTrainingConfig = LicenceTrainingConfig(),
) -> LicenceClassifier:
    """Train on the templates and a bounded sample of `docs`, which may be empty."""
    sample_df = sample_training_data(docs, F.lit(UNKNOWN), config.sample)
    lines = sorted(
        {line for row in sample_df.collect() for line in row["text"].split("\n")}
    )
    return fit_licence_classifier(lines, families, config)


def fit_licence_classifier(
    corpus_texts: list[str],
    families: Mapping[str, LicenceFamily],
    config: LicenceTrainingConfig,
) -> LicenceClassifier:
    """Train with `corpus_texts` as "unknown" examples, excluding any that match a template."""
    matcher = TemplateMatcher(families)

    def is_notice(text: str) -> bool:
        pairs = product(matcher.readings(text), families)
        return any(matcher.similarity(*pair) >= MIN_SIMILARITY for pair in pairs)

    corpus_texts = [text for text in corpus_texts if not is_notice(text)]
    templates = [text for family in families.values() for text in family.templates]
    features = NgramFeatures.of([*templates, *NEGATED_GRANT_TEMPLATES, *HARD_NEGATIVES])
    classes = [UNKNOWN, *families]
    name_feature_ids, _ = features.encode(
        pa.array(_all_licence_names(families), pa.string())
    )
    in_name = np.isin(
        np.arange(len(features)),
        name_feature_ids[name_feature_ids >= len(features.words)],
    )

    texts, class_names = zip(
        *_generate_training_examples(
            corpus_texts or list(HARD_NEGATIVES), families, config
        )
    )
    texts = pa.array(texts)
    labels = np.array([classes.index(name) for name in class_names])
    held_out = np.arange(len(labels)) % 5 == 0
    weights = np.zeros((len(classes), len(features)))
    bias = np.zeros(len(classes))
    model = LicenceClassifier(classes, matcher, features, in_name, weights, bias)
    model._fit(texts.filter(~held_out), labels[~held_out], config)
    return model._calibrated(texts.filter(held_out), labels[held_out])


def scan_licences(docs: DataFrame, model: LicenceClassifier) -> DataFrame:
    """Return doc_id, n_paragraphs, `findings` and the sorted confirmed `licences` for each row.

    Wrapped lines are joined into paragraphs. Each finding contains the zero-based start line of its
    `paragraph`, the family, its probability, the similarity to the family's closest template, and
    a `confirmed` flag that is true if the similarity reaches `MIN_SIMILARITY`. Ties go to
    "unknown", then to the family listed first.

    Null or empty texts have no paragraphs, and long texts are not truncated. Duplicate rows get
    identical results, empty input returns no rows, and extra columns are ignored regardless of
    their names.
    """
    schema = f"n_paragraphs long, findings array<struct<{_FINDING_SCHEMA}>>"
    flagged_findings = F.transform(
        "findings",
        lambda finding: finding.withField(
            "confirmed", finding.similarity >= MIN_SIMILARITY
        ),
    )
    confirmed_findings = F.filter("findings", lambda finding: finding.confirmed)
    return (
        annotate(docs, model.scan, schema)
        .withColumn("findings", flagged_findings)
        .withColumn(
            "licences", F.array_sort(F.array_distinct(confirmed_findings.family))
        )
    )


def _encode_bigrams(
    ids: np.ndarray, row_ids: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer key and the paragraph index for each bigram of in-vocabulary words."""
    starts = np.flatnonzero(
        (ids[:-1] >= 0) & (ids[1:] >= 0) & (row_ids[:-1] == row_ids[1:])
    )
    return ids[starts] * vocab_size + ids[starts + 1], row_ids[starts]


def _l2_norm_scale(offsets: np.ndarray) -> np.ndarray:
    """Return a column vector of factors that L2-normalise each paragraph's binary features."""
    return 1 / np.sqrt(np.maximum(np.diff(offsets), 1))[:, None]


def _all_licence_names(families: Mapping[str, LicenceFamily]) -> list[str]:
    return [name for family in families.values() for name in family.names]


def _generate_training_examples(
    corpus_texts: list[str],
    families: Mapping[str, LicenceFamily],
    config: LicenceTrainingConfig,
) -> Iterator[tuple[str, str]]:
    """Yield (text, label) training examples for each family and for the "unknown" class.

    "Unknown" examples are corpus text, hard negatives, negated grants, grants of fake licences and
    isolated words from licence names.
    """
    rng = Random(config.seed)
    names = _all_licence_names(families)
    name_words = sorted(
        set(" ".join(names).encode().translate(ALPHANUMERIC_TABLE).decode().split())
    )
    corpus_words = " ".join([*corpus_texts, *HARD_NEGATIVES]).split()

    def augment(text: str) -> str:
        words = text.split()
        if len(words) > 12:
            text = " ".join(word for word in words if rng.random() > 0.1)
        return rng.choice([text, text, f"{rng.choice(corpus_texts)} {text}"])

    for name, family in families.items():
        # Emit each template twice in a row so at least one copy lands in the training split.
        yield from ((template, name) for template in family.templates for _ in range(2))
        # Open licences often follow an "All rights reserved" statement, which they override.
        prefixes = ["", "", "Copyright (c) the authors. All rights reserved. "]
        for _ in range(config.examples_per_family):
            pool = (
                family.notices
                if family.notices and rng.random() < 0.3
                else family.templates
            )
            yield rng.choice(prefixes) + augment(rng.choice(pool)), name
    for _ in range(config.unknown_examples):
        suffix = rng.choice(
            ["", " License", " Public License", " License, version 2.0"]
        )
        fake_grant = rng.choice(GRANT_TEMPLATES).format(
            f"x{rng.choice(corpus_words)}{suffix}"
        )
        keywords = " ".join(rng.sample(name_words, rng.randint(1, 2)))
        negated_grant = rng.choice(NEGATED_GRANT_TEMPLATES).format(rng.choice(names))
        hard_negative = rng.choice(
            [
                fake_grant,
                negated_grant,
                keywords,
                keywords,
                rng.choice(HARD_NEGATIVES),
                "",
            ]
        )
        yield augment(hard_negative or rng.choice(corpus_texts)), UNKNOWN
