"""Tests for token counts against an independent unigram tokenizer and manual segmentations."""

from random import Random

from tokenizers.models import Unigram

from gaugebook.llm.token_counts import TRIE_DEPTH, WORD_START, count_tokens, read_pieces
from gaugebook.llm.tokenization import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, split_words
from tests.support.compare import assert_same_rows


def test_counts_match_huggingface_unigram_model(spark, sample_data):
    pieces = read_pieces(resolve_tokenizer_path("piece_bpe_32k.model"))
    byte_fallbacks = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    model = Unigram([("<unk>", 0.0), *byte_fallbacks, *pieces.items()], 0, True)

    def count_word_tokens(word: str) -> int:
        return len(model.tokenize(WORD_START + word))

    rows = [
        (row["doc_id"], row["text"]) for row in sample_data.rows("documents")
    ] + EDGE_CASE_ROWS
    lengths = [*range(TRIE_DEPTH - 3, TRIE_DEPTH + 12), 20_000]
    rows += [(n, ("international" * n)[:n]) for n in lengths]
    rows += [(n, "".join(Random(n).choices("aeinrst=é梦🙂", k=n))) for n in lengths]
    expected = [
        (i, len(split_words(text)), sum(map(count_word_tokens, split_words(text))))
        for i, text in rows
    ]
    assert_same_rows(
        count_tokens(make_corpus_df(spark, rows), pieces).drop("log_probability"),
        expected,
    )


def test_segmentation_prefers_highest_likelihood_then_fewest_tokens(spark):
    pieces = {
        WORD_START: -1.0,
        "a": -1.0,
        "b": -1.0,
        "c": -1.0,
        "ab": -2.0,
        "abc": -8.0,
    }
    cases = {
        "a": (2, -2),
        "ab": (2, -3),
        "abc": (3, -4),
        "ab ab": (4, -6),
        "a€": (5, -20),
    }
    cases["abc" * TRIE_DEPTH + "€"] = (2 * TRIE_DEPTH + 4, -3 * TRIE_DEPTH - 19)
    counts_df = count_tokens(make_corpus_df(spark, enumerate(cases)), pieces).orderBy(
        "doc_id"
    )
    assert [row[2:] for row in counts_df.collect()] == list(cases.values())
