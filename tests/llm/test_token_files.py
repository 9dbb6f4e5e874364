"""Tests for token files: exact round trips and the on-disk format that external readers see."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from gaugebook.llm.token_files import (
    TokenFileReader,
    find_corrupt_token_files,
    read_token_files,
    write_token_files,
)
from gaugebook.llm.tokenization import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, generate_text

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


@pytest.mark.parametrize(
    "name, end_id, kind", [(WORDS, 1, "<u2"), (BYTES, 70_000, "<u4")]
)
def test_round_trip_preserves_all_documents_in_id_order(
    spark, tmp_path, name, end_id, kind
):
    rows = [
        (i * 37 % 200, generate_text(i, i % 60)) for i in range(200)
    ] + EDGE_CASE_ROWS
    rows += [(2**63 - 1, "last <|endoftext|>"), (-(2**63), "first")]
    output_dir = tmp_path / "token files"
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    docs_df = make_corpus_df(spark, rows)
    by_word = name == WORDS
    manifest_df = write_token_files(
        docs_df, str(output_dir), resolve_tokenizer_path(name), end_id, by_word, 9_000
    )

    stored_rows = read_token_files(spark, str(output_dir)).collect()
    stored_rows.sort(key=lambda row: row.start)
    doc_tokens = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    assert Counter(
        (row.doc_id, *ids) for row, ids in zip(stored_rows, doc_tokens)
    ) == Counter(
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, end_id)
        for doc_id, text in rows
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *non_null_ids]
    assert [row.n_tokens for row in stored_rows] == list(map(len, doc_tokens))
    assert [row.start for row in stored_rows] == list(
        accumulate(map(len, doc_tokens[:-1]), initial=0)
    )

    shards = sorted(manifest_df.collect())
    all_tokens = np.concatenate(doc_tokens)
    assert len(shards) > 4
    shard_tokens = [
        np.memmap(output_dir / f"{shard.stem}.tokens", kind, "r") for shard in shards
    ]
    assert np.array_equal(np.concatenate(shard_tokens), all_tokens)
    starts = [
        np.fromfile(output_dir / f"{s.stem}.offsets", "<u8")[:-1] + s.first_token
        for s in shards
    ]
    assert np.concatenate(starts).tolist() == [row.start for row in stored_rows]

    reader = TokenFileReader(str(output_dir))
    assert [
        reader.document(index).tolist() for index in range(reader.documents)
    ] == doc_tokens
    for start, length in (
        (0, reader.tokens),
        (shards[2].first_token - 3, 5),
        (reader.tokens - 1, 1),
    ):
        assert np.array_equal(
            reader.window(start, length), all_tokens[start : start + length]
        )
    with pytest.raises(IndexError):
        reader.window(reader.tokens, 1)
    for row in stored_rows:
        for offset in (0, row.n_tokens - 1):
            assert reader.origin(row.start + offset) == (row.doc_id, offset)


def test_duplicate_rows_are_distributed_across_shards(spark, tmp_path):
    docs_df = make_corpus_df(
        spark, [(1, "before"), *[(2, generate_text(2, 20))] * 2_000, (3, "after")]
    )
    manifest_df = write_token_files(
        docs_df, str(tmp_path), resolve_tokenizer_path(WORDS), 1, True, 50_000
    )
    assert max(shard.documents for shard in manifest_df.collect()) < 1_200
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [1, *[2] * 2_000, 3]


def test_ignores_orphan_files_and_rejects_overwrites_and_truncated_shards(
    spark, tmp_path
):
    # The orphan file and the corruption are simulated.
    (tmp_path / "shard-000000-stopped.tokens").write_bytes(b"\x07")
    write_args = (
        make_corpus_df(spark, [(1, "one two")]),
        str(tmp_path),
        resolve_tokenizer_path(WORDS),
        1,
    )
    (shard,) = write_token_files(*write_args).collect()
    assert [
        row.n_tokens for row in read_token_files(spark, str(tmp_path)).collect()
    ] == [3]
    with pytest.raises(FileExistsError):
        write_token_files(*write_args)
    (tmp_path / f"{shard.stem}.tokens").write_bytes(b"\x07\x00")
    with pytest.raises(PythonException, match="size that the manifest states"):
        read_token_files(spark, str(tmp_path)).collect()


def test_detects_bit_flip_and_missing_file(spark, tmp_path):
    docs_df = make_corpus_df(spark, [(i, generate_text(i, 30)) for i in range(20)])
    manifest_df = write_token_files(
        docs_df, str(tmp_path), resolve_tokenizer_path(WORDS), 1, True, 1_000
    )
    assert find_corrupt_token_files(spark, str(tmp_path)).collect() == []

    # Simulate corruption by flipping one bit and deleting one file.
    first, *_, last = sorted(manifest_df.collect())
    np.memmap(tmp_path / f"{first.stem}.tokens", np.uint8)[5] ^= 1
    (tmp_path / f"{last.stem}.docs").unlink()
    assert sorted(find_corrupt_token_files(spark, str(tmp_path)).collect()) == [
        (first.shard, f"{first.stem}.tokens", "altered"),
        (last.shard, f"{last.stem}.docs", "missing"),
    ]


def test_empty_corpus_writes_no_shards(spark, tmp_path):
    manifest_df = write_token_files(
        make_corpus_df(spark, []), str(tmp_path), resolve_tokenizer_path(WORDS), 1
    )
    assert (
        manifest_df.collect() == read_token_files(spark, str(tmp_path)).collect() == []
    )
    assert TokenFileReader(str(tmp_path)).tokens == 0
