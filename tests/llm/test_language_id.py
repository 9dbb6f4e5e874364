"""Test the byte-level network's gradients and held-out accuracy on synthetic languages."""

from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gaugebook.llm.language_id import (
    ByteNetwork,
    LanguageTrainingConfig,
    identify_languages,
    train_language_id,
)
from gaugebook.llm.training import log_softmax
from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df

# The first two languages have identical letter frequencies, so only letter order distinguishes them.
SYLLABLES = {
    "aa": ["ka", "to", "mi"],
    "bb": ["ko", "ti", "ma"],
    "cc": ["жа", "ли", "梦"],
}
WEIGHT_NAMES = ("embedding", "filters", "filter_bias", "output", "output_bias")


def generate_language_text(language: str, seed: int, words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(words)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    untrained = ByteNetwork.fit(
        pa.array(["a", "b"]), ["aa", "bb"], LanguageTrainingConfig(steps=0)
    )
    weights = {
        name: rng.normal(0, 0.3, getattr(untrained, name).shape)
        for name in WEIGHT_NAMES
    }
    network = replace(untrained, **weights)
    windows = rng.integers(0, 256, (4, 20))
    labels = np.array([0, 1, 1, 0])

    def loss(**overrides: np.ndarray) -> float:
        return -log_softmax(replace(network, **overrides).logits(windows))[
            range(4), labels
        ].mean()

    for name, gradient in zip(
        WEIGHT_NAMES, network.gradients(windows, labels), strict=True
    ):
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        loss_delta = loss(**{name: weights[name] + perturbation}) - loss()
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_classify_aggregates_over_all_windows():
    texts = [generate_language_text(language, 1, 30) for language in SYLLABLES]
    network = ByteNetwork.fit(
        pa.array(texts), list(SYLLABLES), LanguageTrainingConfig(steps=3)
    )

    def log_probabilities(window: bytes) -> np.ndarray:
        embedded = network.embedding[list(window.ljust(128))]
        activations = [
            embedded[i : i + 5].ravel() @ network.filters for i in range(124)
        ]
        pooled = np.maximum(np.max(activations, axis=0) + network.filter_bias, 0)
        logits = pooled @ network.output + network.output_bias
        return logits - np.log(np.exp(logits).sum())

    mixed_text = " ".join(texts * 8)
    for text in (
        mixed_text[:length] for length in (1, 124, 125, 128, 129, len(mixed_text))
    ):
        windows = [
            text.encode()[start : start + 128]
            for start in range(0, len(text.encode()), 124)
        ]
        scores = np.exp(
            np.average([*map(log_probabilities, windows)], 0, [*map(len, windows)])
        )
        prediction = network.classify(pa.array([text.upper()]))
        assert prediction["lang_pred"] == network.languages[scores.argmax()]
        assert prediction["score"] == pytest.approx(
            scores.max() / scores.sum(), abs=1e-5
        )


def test_classifies_held_out_documents_and_edge_cases(spark):
    languages = list(SYLLABLES) * 60
    rows = [
        (i, generate_language_text(lang, i, 4 + i % 50), lang)
        for i, lang in enumerate(languages)
    ]
    mixed_text = f"{generate_language_text('aa', 1, 500)} {generate_language_text('bb', 2, 20_000).upper()}"
    docs = make_corpus_df(
        spark,
        [*rows, (500, mixed_text), (501, "12 + 3 = 15 🙂", "dd"), *EDGE_CASE_ROWS],
    )
    network = train_language_id(docs.where("doc_id IS NULL OR doc_id >= 60"))
    assert network.languages == list(SYLLABLES)

    results = identify_languages(docs, network).collect()
    assert len(results) == docs.count()
    assert all(0 <= row["score"] <= 1 for row in results)
    predicted = {row["doc_id"]: row["lang_pred"] for row in results}
    assert [predicted[i] for i in (*range(60), 500)] == [*languages[:60], "bb"]
    assert {i for i, language in predicted.items() if language == "und"} == {
        501,
        9001,
        9002,
        9003,
    }


def test_empty_model_predicts_undetermined_and_ties_resolve_to_first_language():
    empty_network = ByteNetwork.fit(
        pa.array([], pa.string()), [], LanguageTrainingConfig()
    )
    assert empty_network.classify(pa.array(["text"])) == {
        "lang_pred": ["und"],
        "score": [0],
    }
    tied_network = ByteNetwork.fit(
        pa.array(["a", "b"]), ["bb", "aa"], LanguageTrainingConfig(steps=0)
    )
    assert tied_network.classify(pa.array(["text"]))["lang_pred"] == ["aa"]
