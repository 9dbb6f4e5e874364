"""Tests for splitting texts into shards and words."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugebook.llm.shards import shards
from gaugebook.llm.words import LOWERCASE_TABLE, TokenizedTexts
from tests.llm.support import split_words

TEXTS = st.lists(st.text("aAÉ🙂 \t\n\x0b\x1c\xa0", max_size=12), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_word_splitting_matches_regex_on_sliced_arrays(texts):
    tokenized = TokenizedTexts.split(
        pa.array(["cut off", *texts, "too"])[1:-1], LOWERCASE_TABLE
    )
    words = tokenized.vocabulary.take(tokenized.ids).to_pylist()
    assert [words[a:b] for a, b in pairwise(tokenized.bounds)] == [
        split_words(t, True) for t in texts
    ]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab", max_size=30), max_size=20))
def test_shards_preserve_all_rows_and_exceed_size_limit_by_at_most_one_text(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    shard_texts = [shard["text"].to_pylist() for shard in shards([batch], size=20)]
    assert sum(shard_texts, []) == texts
    assert all(
        sum(len(text or "") for text in shard[1:]) <= 20 for shard in shard_texts
    )
