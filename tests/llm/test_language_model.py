"""Test the sharded backoff automaton against a per-token evaluation of the smoothing formula."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gaugebook.llm import language_model
from gaugebook.llm.language_model import MAX_TASKS, score_with_ngram_model
from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, generate_text, split_words
from tests.support.compare import assert_same_rows

BOUNDARY = " "


class ReferenceModel:
    def __init__(self, texts: list[str | None], strengths: tuple[float, ...]) -> None:
        self.strengths = strengths
        ngrams = [ngram for text in texts for ngram in self.ngrams(text)]
        self.counts = Counter(ngram[i:] for ngram in ngrams for i in range(len(ngram)))
        self.tokens = len(ngrams)
        self.words = {ngram[-1] for ngram in ngrams}

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = (BOUNDARY, *split_words(text, lower=True), BOUNDARY)
        context_size = len(self.strengths)
        return [tokens[max(0, i - context_size) : i + 1] for i in range(1, len(tokens))]

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.tokens + 0.5 * (len(self.words) + 1)
            )
        strength = self.strengths[len(ngram) - 2]
        smoothed = self.counts[ngram] + strength * self.probability(ngram[1:])
        return smoothed / (self.counts[ngram[:-1]] + strength)


@pytest.mark.parametrize(
    "strengths, max_tasks, group",
    [
        *(
            (strengths, MAX_TASKS, 256)
            for strengths in ((), (5.0, 2.0), (5.0, 2.0, 1.0))
        ),
        ((5.0, 2.0), 2, 256),
        ((5.0, 2.0), 3, 3),
    ],
)
def test_scores_match_reference_regardless_of_partitioning(
    spark, strengths, max_tasks, group
):
    rows = [
        *((i, generate_text(i, i % 50, vocabulary=4 + i % 9)) for i in range(150)),
        *EDGE_CASE_ROWS,
    ]
    train_mask = [doc_id is not None and doc_id % 3 != 0 for doc_id, _ in rows]
    model = ReferenceModel(
        [row[1] for row, is_train in zip(rows, train_mask) if is_train], strengths
    )
    expected = []
    for (doc_id, text), is_train in zip(rows, train_mask):
        ngrams = model.ngrams(text)
        n_known = sum(ngram[-1] in model.words for ngram in ngrams)
        unigram_score = sum(
            math.log10(model.probability(ngram[-1:])) for ngram in ngrams
        )
        score = sum(math.log10(model.probability(ngram)) for ngram in ngrams)
        expected.append(
            (doc_id, is_train, len(ngrams), n_known, unigram_score, score, model.tokens)
        )

    docs = make_corpus_df(spark, rows)
    sharding_args = (1_000, 9_000, max_tasks, group)
    scored_df = score_with_ngram_model(
        docs, F.col("doc_id") % 3 != 0, strengths, *sharding_args
    )
    assert_same_rows(scored_df.drop("perplexity"), expected)


def test_shuffle_size_scales_linearly_and_group_size_stays_bounded(spark, monkeypatch):
    original_by_range = language_model._AggregationLevel.by_range
    group_sizes = []

    def by_range_spy(level, df):
        if "sender" in df.columns:
            group_sizes.append(
                [
                    group["count"]
                    for group in original_by_range(level, df).count().collect()
                ]
            )
        return original_by_range(level, df)

    def measure_max_shuffle_and_group_size(n_blocks: int) -> tuple[int, int]:
        group_sizes.clear()
        docs = make_corpus_df(
            spark,
            [(i, generate_text(i, 99, vocabulary=10**6)) for i in range(n_blocks)],
        )
        score_with_ngram_model(
            docs, F.lit(True), (), 1, 100, max_tasks=2, senders_per_group=16
        )
        return max(map(sum, group_sizes)), max(map(max, group_sizes))

    monkeypatch.setattr(language_model._AggregationLevel, "by_range", by_range_spy)
    (shuffle_1x, group_1x), (shuffle_2x, group_2x) = map(
        measure_max_shuffle_and_group_size, (128, 256)
    )
    assert shuffle_2x / shuffle_1x == pytest.approx(2, abs=0.1)
    assert max(group_1x, group_2x) < 2 * 16


def test_reference_probabilities_sum_to_one_for_each_history():
    model = ReferenceModel(
        [generate_text(i, i, vocabulary=5) for i in range(20)], (5.0, 2.0)
    )
    for history in [
        (BOUNDARY,),
        (BOUNDARY, "w1"),
        ("w1", "w2"),
        ("new", "w2"),
        ("w2", "new"),
    ]:
        total = sum(
            model.probability((*history, word)) for word in (*model.words, "new")
        )
        assert total == pytest.approx(1)


def test_all_tokens_are_unknown_without_training_data(spark):
    scored_df = score_with_ngram_model(
        make_corpus_df(spark, [(1, "a b"), (2, None)]), F.lit(False)
    )
    expected = [(1, 3, 0, 0.0), (2, 1, 0, 0.0)]
    assert_same_rows(
        scored_df.select("doc_id", "n_tokens", "n_known", "score"), expected
    )
