"""Test minimum bin slack packing against brute force, and the tokenize/pack/unpack round trip."""

from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugebook.llm import tokenization
from gaugebook.llm.packing import assemble_sequences, minimum_slack_bins, pack_pieces
from gaugebook.llm.tokenization import tokenize_into_pieces, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, generate_text

PIECE_SCHEMA = "doc_id long, piece int, length long"
EDGE_CASE_CHARACTERS = "aAsİΣéя.,!'#<|1   \u0301\xa0"


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_each_bin_contains_longest_remaining_piece_with_minimum_slack(lengths):
    remaining = sorted(lengths)
    for combination, n_bins in minimum_slack_bins(Counter(lengths), 30):
        for _ in range(n_bins):
            subset_sums = {remaining[-1]}
            for length in remaining[:-1]:
                subset_sums |= {
                    total + length for total in subset_sums if total + length <= 30
                }
            assert (max(combination), sum(combination.elements())) == (
                remaining[-1],
                max(subset_sums),
            )
            for length in combination.elements():
                remaining.remove(length)
    assert not remaining


def test_outperforms_best_fit_decreasing_and_scales_to_large_piece_counts():
    assert (
        sum(n_bins for _, n_bins in minimum_slack_bins({5: 1, 4: 2, 3: 1, 2: 2}, 10))
        == 2
    )
    assert (
        sum(n_bins for _, n_bins in minimum_slack_bins({4: 10**12, 3: 2 * 10**12}, 10))
        == 10**12
    )


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_packed_sequences_preserve_all_pieces(spark, name, by_word):
    path = resolve_tokenizer_path(f"{name}.json")
    rows = [
        *((i, generate_text(i, i)) for i in range(40)),
        (41, "It's ΟΔΟΣ é ́<|endoftext|>x"),
    ]
    rows += [(42, "a " * 510 + "a"), (43, "a " * 511 + "a"), *EDGE_CASE_ROWS]
    rows += [
        (100 + i, "".join(Random(i).choices(EDGE_CASE_CHARACTERS, k=60)))
        for i in range(99)
    ]
    tokenizer = Tokenizer.from_file(str(path))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, start // 512, *ids[start : start + 512])
            for start in range(0, len(ids), 512)
        )

    pieces = tokenize_into_pieces(
        make_corpus_df(spark, rows), path, 512, end_id=0, by_word=by_word
    )
    sequences = assemble_sequences(pack_pieces(pieces, 512)).collect()
    unpacked = Counter()
    for sequence in sequences:
        ids, packed_pieces = (
            np.frombuffer(sequence["ids"], "<u4").tolist(),
            sequence["pieces"],
        )
        ends = list(accumulate(piece["length"] for piece in packed_pieces))
        assert [piece["offset"] for piece in packed_pieces] == [0, *ends[:-1]]
        assert len(ids) == ends[-1] == sequence["n_tokens"] <= 512
        for piece, end in zip(packed_pieces, ends):
            unpacked[piece["doc_id"], piece["piece"], *ids[piece["offset"] : end]] += 1
    assert unpacked == expected
    assert len(sequences) == -(
        -sum(sequence["n_tokens"] for sequence in sequences) // 512
    )


@pytest.mark.parametrize("cache_bytes", [0, 2_000, 1 << 20])
def test_token_ids_are_independent_of_word_cache(monkeypatch, cache_bytes):
    monkeypatch.setattr(tokenization, "_CACHE_BYTES", cache_bytes)
    tokenizer_json = resolve_tokenizer_path("word_bpe_49k.json").read_text("utf-8")
    word_encoder = tokenization._WordEncoder(tokenizer_json)
    text_encoder = tokenization.TextEncoder(tokenizer_json)
    edge_cases = [
        ["".join(Random(i).choices(EDGE_CASE_CHARACTERS, k=300))] for i in range(20)
    ]
    for shard in [
        [""],
        ["only letters"],
        ["1 2 ?"],
        [" ", "only, letters!"],
        *edge_cases,
        *edge_cases,
    ]:
        assert word_encoder.encode(pa.array(shard)) == text_encoder.encode(
            pa.array(shard)
        )


def test_breaks_ties_by_id_and_preserves_extra_columns(spark):
    pieces = spark.createDataFrame([(i, 0, 5) for i in (3, 1, 2)], PIECE_SCHEMA)
    extra_columns = dict.fromkeys(["row", "rank", "whole", "offset"], F.lit("own"))
    packed_df = pack_pieces(pieces.withColumns(extra_columns), 10).drop(
        "piece", "length"
    )
    extra_values = ("own",) * 3
    assert sorted(packed_df.collect()) == [
        (1, *extra_values, 0, 0),
        (2, *extra_values, 0, 5),
        (3, *extra_values, 1, 0),
    ]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        pack_pieces(spark.createDataFrame([(1, 0, length)], PIECE_SCHEMA), 10)
