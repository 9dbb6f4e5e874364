"""Test benchmark contamination detection against a brute-force search."""

import re
from os.path import commonprefix
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugebook.llm import decontamination
from gaugebook.llm.decontamination import drop_contaminated, find_contamination
from gaugebook.llm.suffix_array import SuffixArray
from gaugebook.llm.words import TokenizedTexts
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_text,
    collect_retained_docs,
)
from tests.support.settings import get_executed_plan

ITEM_SCHEMA = "item_id long, text string"


def reference_matches(text: str, items: list[tuple], window: int) -> list[tuple]:
    words = re.findall(r"\w+", text.lower())
    matches = set()
    for item_id, item_text in items:
        item_words, max_end = re.findall(r"\w+", (item_text or "").lower()), 0
        for start in range(len(words) * bool(item_words)):
            length = max(
                len(commonprefix([words[start:], item_words[i:]]))
                for i in range(len(item_words))
            )
            if length >= min(window, len(item_words)) and start + length > max_end:
                matches.add((start, length, item_id))
                max_end = start + length
    return sorted(matches)


@settings(deadline=None)
@given(st.lists(st.text("ab ", max_size=40), min_size=1, max_size=5))
def test_suffix_array_is_sorted(texts):
    index = SuffixArray.build(TokenizedTexts.split(pa.array(texts * 2)))
    symbols = index.symbols.tolist()
    assert index.order.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_finds_longest_match_at_each_position(spark, block_bytes):
    rng = Random(1)

    def generate_random_text(max_words: int) -> str:
        return " ".join(
            rng.choices(["a", "A,", "b", "(é)"], k=rng.randint(3, max_words))
        )

    items = [
        *((i, generate_random_text(14)) for i in range(12)),
        (20, "a " * 12),
        (21, None),
        (22, "?!"),
    ]
    texts = [*(generate_random_text(40) for _ in range(100)), "a " * 50]
    result_df = find_contamination(
        make_corpus_df(spark, enumerate(texts)),
        spark.createDataFrame([*items, items[0]], ITEM_SCHEMA),
        window=5,
        block_bytes=block_bytes,
    )
    for row, text in zip(sorted(result_df.collect()), texts, strict=True):
        expected = reference_matches(text, items, 5)
        assert row["matches"] == expected
        assert row["n_hit"] == len(
            {start + i for start, length, _ in expected for i in range(length)}
        )
        assert row["longest_match"] == max(
            (length for _, length, _ in expected), default=0
        )


def test_drops_only_documents_matching_full_window_or_item(spark):
    item_words = generate_text(1, 25).split()
    clean = [
        (1, " ".join(item_words[:9])),
        (2, " ".join(item_words[9:18])),
        (3, "short, but no item"),
    ]
    contaminated = [
        (4, "-".join(item_words[5:15]).upper()),
        (None, "a SHORT item!"),
        (5, "short item"),
    ] * 2
    contaminated.append((6, f"{LONG_TEXT} {' '.join(item_words)}"))
    docs = make_corpus_df(spark, [*clean, *contaminated, *EDGE_CASE_ROWS])
    benchmark = spark.createDataFrame(
        [(1, " ".join(item_words)), (None, "Short item")], ITEM_SCHEMA
    )
    retained = collect_retained_docs(drop_contaminated(docs, benchmark), docs)
    assert retained == sorted([*clean, *EDGE_CASE_ROWS], key=repr)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_multi_block_benchmark_scans_corpus_once_without_materializing_it(
    spark, tmp_path
):
    items = [(i, generate_text(i, 20)) for i in range(30)]
    make_corpus_df(spark, [*items, (30, generate_text(30, 20))]).write.parquet(
        str(tmp_path / "docs")
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))
    result_df = find_contamination(
        docs, spark.createDataFrame(items, ITEM_SCHEMA), block_bytes=600
    )
    assert sorted(result_df.inputFiles()) == sorted(docs.inputFiles())
    assert get_executed_plan(result_df).count(") MapInArrow") == 1
    expected = [[(0, 20, item_id)] for item_id, _ in items]
    assert [row["matches"] for row in sorted(result_df.collect())] == [*expected, []]


def test_comparison_count_is_linear_in_match_length(monkeypatch):
    original_narrow = SuffixArray.narrow
    search_counts = []

    def narrow_spy(index, low, *args):
        search_counts.append(len(low))
        return original_narrow(index, low, *args)

    monkeypatch.setattr(SuffixArray, "narrow", narrow_spy)
    item = generate_text(1, 20_000)
    block = decontamination._BenchmarkBlock(
        pa.array([7]), TokenizedTexts.split(pa.array([item]))
    )
    result = decontamination._search_shard(
        pa.array([f"so {item} ends", item]), [block], window=10
    )
    assert result["matches"].to_pylist() == [
        [{"start": start, "length": 20_000, "item_id": 7}] for start in (1, 0)
    ]
    assert sum(search_counts) < 12 * 20_000
