"""Tests for the factorization machine's held-out accuracy. The insults are synthetic test data."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from gaugebook.llm.toxicity import (
    HASH_BUCKETS,
    FactorizationMachine,
    ToxicityTrainingConfig,
    hash_terms,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, make_corpus_df, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"


def reference_score(model: FactorizationMachine, text: str) -> float:
    words = re.findall("[a-z0-9]+", text.lower())
    hashes = [xxh64_intdigest(word.encode()) for word in words]
    hashes += [~xxh64_intdigest(word[:5].encode()) for word in words]
    features = {model.feature_of[value % HASH_BUCKETS] for value in hashes} - {-1}
    values = {i: max(model.salience[i], 0.5 / len(features) ** 0.5) for i in features}
    clip_ratio = max(1, sum(value**2 for value in values.values()) ** 0.5 / 4)
    scaled_factors = [
        model.factors[:, i] * value / clip_ratio for i, value in values.items()
    ]
    logit = model.bias[0] + sum(
        model.weights[i] * value / clip_ratio for i, value in values.items()
    )
    return 1 / (
        1 + np.exp(-logit - sum(a @ b for a, b in combinations(scaled_factors, 2)))
    )


def test_learns_pairwise_interactions_when_single_terms_are_uninformative():
    rng = Random(1)
    label_by_pair = {"vermin martians": True, "sue beetles": True}
    label_by_pair |= {"vermin beetles": False, "sue martians": False}
    sampled_pairs = rng.choices(list(label_by_pair), k=800)
    texts = pa.array(
        [
            f"{generate_text(i, 8, vocabulary=60)} {pair}"
            for i, pair in enumerate(sampled_pairs)
        ]
    )
    labels = np.array([label_by_pair[pair] for pair in sampled_pairs])

    def held_out_accuracy(config: ToxicityTrainingConfig) -> float:
        model = FactorizationMachine.fit(*hash_terms(texts[:600]), labels[:600], config)
        return np.mean((model.probabilities(texts[600:]) >= 0.5) == labels[600:])

    assert held_out_accuracy(ToxicityTrainingConfig()) > 0.95
    assert held_out_accuracy(ToxicityTrainingConfig(factors=0)) < 0.7


def test_score_matches_explicit_sum_of_pairwise_interactions():
    texts = pa.array(["one two three"])
    rng = np.random.default_rng(1)
    terms, _ = hash_terms(texts)
    feature_index = np.full(terms.max() + 1, -1)
    feature_index[terms] = range(len(terms))
    weights = rng.normal(0, 0.3, len(terms))
    factors = rng.normal(0, 0.3, (4, len(terms)))
    model = FactorizationMachine(
        feature_index, np.ones(len(terms)), np.ones(1), weights, factors
    )
    logit = 1 + weights.sum() + sum(a @ b for a, b in combinations(factors.T, 2))
    assert model.probabilities(texts) == pytest.approx([1 / (1 + np.exp(-logit))])


def test_scores_unseen_documents_and_edge_case_rows(spark):
    rows = [
        (i, generate_text(i, 20 + i % 200) + " NITWIT, dolt!" * (i % 7 == 0))
        for i in range(500)
    ]
    edge_case_labels = [(None, 1), (1, None), (2, 0), (9001, 1), (777, 1)]
    labels_df = spark.createDataFrame(
        [(i, int(i % 7 == 0)) for i in range(400)] + edge_case_labels, LABEL_SCHEMA
    )
    docs_df = make_corpus_df(
        spark, [*rows, (700, f"{LONG_TEXT} nitwit dolt"), *EDGE_CASE_ROWS]
    )

    scored_rows = score_toxicity(docs_df, train_toxicity(docs_df, labels_df)).collect()
    assert len(scored_rows) == docs_df.count()
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    assert sorted(row["doc_id"] for row in scored_rows if row["predicted"]) == [
        *range(0, 500, 7),
        700,
    ]

    untrained_scores_df = score_toxicity(
        docs_df, train_toxicity(docs_df, labels_df.limit(0))
    )
    assert untrained_scores_df.select("score", "predicted").distinct().collect() == [
        (0.5, 1)
    ]


@pytest.mark.parametrize("phrase_words", [0, 60])
def test_learns_from_full_sample_of_duplicates_with_shared_phrase(spark, phrase_words):
    def make_text(i: int) -> str:
        phrase = " ".join(f"p{n}" for n in range(phrase_words)) * (
            i % 2 == 0 or i % 20 == 1
        )
        return f"{generate_text(i, 40)} {phrase}" + " nitwit dolt" * (i % 2 == 0)

    train_rows = [(i, make_text(i % 800)) for i in range(12_000)]
    labels_df = spark.createDataFrame(
        [(i, int(i % 2 == 0)) for i, _ in train_rows], LABEL_SCHEMA
    )
    model = train_toxicity(make_corpus_df(spark, train_rows), labels_df)
    unseen_df = make_corpus_df(spark, [(i, make_text(i)) for i in range(800, 860)])
    for doc_id, score, predicted in score_toxicity(unseen_df, model).collect():
        assert score == pytest.approx(
            reference_score(model, make_text(doc_id)), abs=1e-4
        )
        assert predicted == (doc_id % 2 == 0)


def test_fit_raises_when_training_diverges():
    terms = hash_terms(pa.array(["a b", "a b c", "a c"]))
    labels = np.array([True, False, False])
    with np.errstate(all="ignore"), pytest.raises(FloatingPointError, match="diverged"):
        FactorizationMachine.fit(
            *terms, labels, ToxicityTrainingConfig(steps=5, learning_rate=1e38)
        )
