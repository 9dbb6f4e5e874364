"""Tests for the size-limited sample used to train classifiers."""

from collections import Counter

from pyspark.sql import functions as F

from gaugebook.llm.training import SampleLimits, sample_training_data
from tests.llm.support import LONG_TEXT, make_corpus_df, generate_text


def test_sample_respects_limits_keeps_rare_labels_and_is_independent_of_partitioning(
    spark,
):
    rows = [
        (i, generate_text(i, 10), "common" if i % 100 else "rare") for i in range(1_000)
    ]
    docs_df = make_corpus_df(
        spark, [*rows, *rows, (-1, LONG_TEXT, "rare"), (-2, None, "rare")]
    )

    def collect_sample(df, limits):
        return sorted(sample_training_data(df, F.col("lang"), limits).collect())

    loose_limits = SampleLimits(rows=100, text_bytes=50_000)
    sampled_rows = collect_sample(docs_df, loose_limits)
    label_counts = Counter(row["label"] for row in sampled_rows)
    assert label_counts["rare"] == 10 and 30 < label_counts["common"] <= 90
    assert sampled_rows == collect_sample(docs_df.repartition(5), loose_limits)
    assert (
        900
        < sum(
            len(row["text"])
            for row in collect_sample(docs_df, SampleLimits(100, 1_000))
        )
        <= 1_000
    )
