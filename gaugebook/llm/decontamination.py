"""Detect and remove training documents that contain benchmark text.

Each corpus shard builds a word-level suffix array, and every suffix of every benchmark item is
binary-searched in it. This finds the longest verbatim matches and their positions without
shuffling the corpus. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased, so differences in punctuation and spacing do not prevent a match.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.folders import create_scratch_folder
from gaugebook.functions.aggregates import total
from gaugebook.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_ids,
    ranges,
    run_starts,
)
from gaugebook.llm.shards import ID_COLUMNS, annotate, apply_preserving_columns, shards
from gaugebook.llm.suffix_array import SuffixArray
from gaugebook.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from gaugebook.sources.bucket import BucketClient

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 8 << 20

_SHARD_BYTES = 4 << 20
_UNKNOWN_WORD_ID = -1

# Interval union: matches are sorted by start, so each adds only the words past the max end so far.
_MATCHED_WORD_COUNT_SQL = """aggregate(
    matches,
    named_struct('words', 0L, 'reach', 0L),
    (so_far, m) -> named_struct(
        'words', so_far.words + greatest(0L, m.start + m.length - greatest(m.start, so_far.reach)),
        'reach', greatest(so_far.reach, m.start + m.length)),
    total -> total.words)"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    keep_columns: Sequence[str] = ID_COLUMNS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return `keep_columns`, n_words, `matches`, n_hit and longest_match for each input row.

    `benchmark` has item_id and text. A match (start, length, item_id) is a maximal span of the
    document that also occurs in the item, measured in words with a 0-based start. It is at least
    `window` words long or covers a whole item. n_hit counts the words covered by any match.
    Documents and items that are null or have no words never match. Duplicate items count once, and
    a null item_id is reported as null.

    Long texts and items are searched in full, and a match takes time linear in its length. An
    empty benchmark matches nothing, and an empty corpus produces no rows. A result column replaces
    any of `keep_columns` with the same name.

    The corpus is scanned once. Each shard builds its suffix array once and searches it one
    benchmark block at a time, so a task holds only about `block_bytes` of the benchmark in memory.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"n_words long, matches array<struct<start: long, length: long, item_id: {id_type}>>"
    search = partial(
        _search_shard,
        blocks=_BenchmarkBlockStore(benchmark, block_bytes),
        window=window,
    )
    annotated = annotate(docs, search, schema, keep_columns, _SHARD_BYTES)

    deduplicate_sql = "filter(matches, (m, i) -> NOT m <=> get(matches, i - 1))"
    return (
        annotated.withColumn("matches", F.sort_array("matches"))
        .withColumn("matches", F.expr(deduplicate_sql))
        .withColumn("n_hit", F.expr(_MATCHED_WORD_COUNT_SQL))
        .withColumn("longest_match", F.expr("coalesce(array_max(matches.length), 0L)"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no match, preserving all columns."""

    def filter_clean(df: DataFrame) -> DataFrame:
        return find_contamination(df, benchmark, window, df.columns).where(
            "size(matches) = 0"
        )

    return apply_preserving_columns(docs, ["text"], filter_clean)


class _BenchmarkBlock(NamedTuple):
    item_ids: pa.Array
    words: TokenizedTexts


class _BenchmarkBlockStore:
    """The benchmark, tokenized once and written to a scratch table that tasks read by block."""

    def __init__(self, benchmark: DataFrame, block_bytes: int) -> None:
        items = benchmark.select("item_id", F.col("text").cast("string")).where(
            "text != ''"
        )
        (num_bytes,) = items.agg(total(F.octet_length("text"))).first()
        id_type = items.schema["item_id"].dataType.simpleString()
        blocks = (
            items.distinct()
            .repartition(max(1, math.ceil(num_bytes / block_bytes)))
            .mapInArrow(
                partial(_split_into_blocks, block_bytes=block_bytes),
                f"items array<{id_type}>, vocabulary array<string>, ids array<int>, bounds array<long>",
            )
        )
        folder = create_scratch_folder(benchmark.sparkSession, "benchmark") / "blocks"
        blocks.write.option("maxRecordsPerFile", 1).parquet(folder.path)
        self._root = folder.path
        self._files = folder.data_files()
        self._last_read: dict[str, list[_BenchmarkBlock]] = {}

    def __iter__(self) -> Iterator[_BenchmarkBlock]:
        for file in self._files:
            if file not in self._last_read:
                self._last_read = {file: self._read(file)}
            yield from self._last_read[file]

    def _read(self, file: str) -> list[_BenchmarkBlock]:
        client = BucketClient(self._root)
        with client.filesystem.open_input_file(client.path(file)) as source:
            table = pq.ParquetFile(source).read(use_threads=False)
        item_ids, vocabulary, ids, offsets = (
            column.combine_chunks().flatten() for column in table
        )
        return [
            _BenchmarkBlock(
                item_ids, TokenizedTexts(vocabulary, ids.to_numpy(), offsets.to_numpy())
            )
        ] * len(table)


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for items in shards(batches, block_bytes):
        words = TokenizedTexts.split(items["text"], ALPHANUMERIC_TABLE)
        columns = {
            "items": items["item_id"],
            "vocabulary": words.vocabulary.cast(pa.string()),
        }
        columns |= {"ids": words.ids, "bounds": words.bounds}
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(col)], col)
                for name, col in columns.items()
            }
        )


@dataclass(frozen=True)
class _Searches:
    """Benchmark suffixes whose first `depth` words match the suffix array range [low, high)."""

    suffix: np.ndarray
    depth: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, selector: np.ndarray) -> "_Searches":
        return _Searches(*(values[selector] for values in vars(self).values()))

    def extended(self, index: SuffixArray, patterns: np.ndarray) -> "_Searches":
        """Extend each search by one word and return those that still match."""
        bounds = index.narrow(
            self.low, self.high, self.depth, patterns[self.suffix + self.depth]
        )
        return _Searches(self.suffix, self.depth + 1, *bounds).where(
            bounds[0] < bounds[1]
        )


def _search_shard(texts: pa.Array, blocks: _BenchmarkBlockStore, window: int) -> dict:
    words = TokenizedTexts.split(texts, ALPHANUMERIC_TABLE)
    index = SuffixArray.build(words)
    if not (
        results := [
            _search_block(index, words.vocabulary, block, window) for block in blocks
        ]
    ):
        return {"n_words": words.counts, "matches": [[]] * len(texts)}
    results = pa.concat_tables(results).sort_by("text")
    offsets = sizes_to_offsets(
        np.bincount(results["text"].to_numpy(), minlength=len(texts))
    )
    fields = results.drop_columns("text")
    matches = pa.StructArray.from_arrays(
        [f.combine_chunks() for f in fields], fields.column_names
    )
    return {
        "n_words": words.counts,
        "matches": pa.ListArray.from_arrays(offsets, matches),
    }


def _search_block(
    index: SuffixArray, vocabulary: pa.Array, block: _BenchmarkBlock, window: int
) -> pa.Table:
    items = block.words
    shard_word_ids = (
        pc.index_in(items.vocabulary, vocabulary).fill_null(_UNKNOWN_WORD_ID).to_numpy()
    )
    patterns = np.insert(shard_word_ids[items.ids], items.bounds[1:], _UNKNOWN_WORD_ID)
    item_indices = offsets_to_row_ids(sizes_to_offsets(items.counts + 1))

    hits = _find_windows(
        index, patterns, np.minimum(items.counts, window)[item_indices]
    )
    item, rank, length = _longest_matches(index, patterns, item_indices, hits)

    # A match is maximal if it ends after every earlier-starting match of the same item.
    sort_key = item * len(index.order) + index.order[rank]
    order = np.argsort(sort_key)
    maximal = order[run_starts(np.maximum.accumulate((sort_key + length)[order]))]
    text, start = index.locate(rank[maximal])
    item_id = block.item_ids.take(item[maximal])
    return pa.table(
        {"text": text, "start": start, "length": length[maximal], "item_id": item_id}
    )


def _find_windows(
    index: SuffixArray, patterns: np.ndarray, min_lengths: np.ndarray
) -> _Searches:
    """Search for every pattern suffix and return those whose first `min_lengths` words match."""
    zeros = np.zeros(len(patterns), np.int64)
    searches = _Searches(
        np.arange(len(patterns)), zeros, zeros, zeros + len(index.order)
    )
    hits = [searches.where(zeros[:0])]
    while len(searches.suffix):
        searches = searches.extended(index, patterns)
        is_hit = searches.depth == min_lengths[searches.suffix]
        hits.append(searches.where(is_hit))
        searches = searches.where(~is_hit)
    return _Searches(*map(np.concatenate, zip(*(vars(hit).values() for hit in hits))))


def _longest_matches(
    index: SuffixArray, patterns: np.ndarray, item_indices: np.ndarray, hits: _Searches
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the item, suffix array rank and longest match length of every window occurrence.

    Windows are deduplicated per item, so repetitive texts do not multiply the output. A match that
    can be extended to the left is contained in a longer one, so it is pruned early.
    """
    window_keys = item_indices[hits.suffix] * len(index.order) + hits.low
    _, first_indices, window_ids = np.unique(
        window_keys, return_index=True, return_inverse=True
    )
    distinct = hits.where(first_indices)
    sizes = distinct.high - distinct.low
    offsets = sizes_to_offsets(sizes)
    rank_to_row_offset = np.zeros(len(patterns), np.int64)
    rank_to_row_offset[hits.suffix] = offsets[window_ids] - hits.low

    # Difference array: each additional word increments a range of rows. Identical ranges count
    # once, because NumPy applies an in-place update only once to a repeated index.
    deltas = np.zeros(offsets[-1] + 1, np.int64)
    while len(hits.suffix):
        hits = hits.where(
            ~index.all_follow(hits.low, hits.high, patterns[hits.suffix - 1])
        )
        hits = hits.extended(index, patterns)
        deltas[rank_to_row_offset[hits.suffix] + hits.low] += 1
        deltas[rank_to_row_offset[hits.suffix] + hits.high] -= 1
    lengths = np.repeat(distinct.depth, sizes) + np.cumsum(deltas[:-1])
    return (
        np.repeat(item_indices[distinct.suffix], sizes),
        ranges(distinct.low, sizes),
        lengths,
    )
