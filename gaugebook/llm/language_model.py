"""Score documents with an unpruned n-gram language model trained on the corpus itself.

The model grows with the corpus, so it stays distributed. Documents are stored as blocks of token
ids. Each block shuffles its distinct n-grams and their local training counts to tasks partitioned
by hash range, and receives the corpus-wide counts back. It then builds only the states and arcs of
the backoff automaton that its texts can reach, and traverses it. N-grams are pre-aggregated per
block, so frequent words and duplicate documents do not cause data skew.

An all-to-all exchange between blocks and ranges would need a number of messages quadratic in the
corpus size, so counts are combined by tree aggregation. At each level, a bounded group of senders
merges its counts and repartitions them into finer ranges. The totals are then propagated back down
the tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gaugebook.folders import materialize, release
from gaugebook.frames import union_all
from gaugebook.functions.aggregates import total
from gaugebook.llm.arrays import sizes_to_offsets, row_sums, run_starts
from gaugebook.llm.backoff_automaton import (
    END,
    BackoffAutomaton,
    ngram_hashes,
    unigram_probabilities,
)
from gaugebook.llm.integer_codes import compress, decompress, from_varints, to_varints
from gaugebook.llm.shards import shards
from gaugebook.llm.words import LOWERCASE_TABLE, TokenizedTexts, hash_strings

# Smoothing strengths: the weight of the lower-order model relative to bigram and trigram counts.
TRIGRAM_STRENGTHS = (1000.0, 100.0)
BLOCK_BYTES = 4 << 20
TOKENS_PER_RANGE = 1_500_000
SENDERS_PER_GROUP = 256

# A large corpus has millions of blocks and ranges, far too many for one shuffle partition each.
MAX_TASKS = 100_000

# Word hashes are clamped to _LEAST_WORD_HASH or above, so END sorts first and gets token id 0.
_END_HASH = np.uint64(1)
_LEAST_WORD_HASH = np.uint64(2)

_BLOCK_SCHEMA = (
    "doc_ids array<long>, trains array<boolean>, n_tokens long, train_tokens long, "
    "tokens binary, token_hashes binary"
)
# The hashes are sorted, so their upper 32 bits compress well with delta encoding.
_LOCAL_COUNTS_SCHEMA = (
    "sender long, hash_range int, high_gaps binary, low_bits array<int>, counts binary"
)
_TOTALS_SCHEMA = "sender long, hash_range int, counts binary, n_seen long"
_SCORES_SCHEMA = (
    "doc_id long, trained_on boolean, n_tokens long, n_known long, unigram_score double, "
    "score double"
)


def score_with_ngram_model(
    docs: DataFrame,
    train_on: Column,
    strengths: Sequence[float] = TRIGRAM_STRENGTHS,
    block_bytes: int = BLOCK_BYTES,
    tokens_per_range: int = TOKENS_PER_RANGE,
    max_tasks: int = MAX_TASKS,
    senders_per_group: int = SENDERS_PER_GROUP,
) -> DataFrame:
    """Train on the rows where `train_on` is true, and score every input row.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. A null or
    empty text has only the end token. Duplicate rows are all counted. The model order is
    `len(strengths) + 1`, and n-grams are identified by 64-bit hashes. The four sizing parameters
    affect only partitioning: once `max_tasks` is reached, each task processes multiple blocks or
    ranges sequentially.

    Output columns: doc_id, trained_on, n_tokens, n_known (tokens seen in training), unigram_score
    and score (the text's log10 probability under the unigram and full models), train_tokens and
    perplexity. Without training data, every token is unknown and has probability 1. A very long
    text gets its own block, empty input returns no rows, and extra columns are used only to
    evaluate `train_on`.
    """
    if senders_per_group < 2:
        raise ValueError("a group must have room for two senders")
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.coalesce(train_on, F.lit(False)).alias("trains"),
    )
    blocks = input_df.mapInArrow(
        partial(_tokenize_into_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
    )
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))
    stats_df = blocks.agg(F.count("*"), total("n_tokens"), total("train_tokens"))
    n_blocks, n_tokens, train_tokens = stats_df.first()

    level = _AggregationLevel(
        n_blocks or 1, 1, n_tokens / tokens_per_range, senders_per_group, max_tasks
    )
    level = level.cut(at_least=docs.sparkSession.sparkContext.defaultParallelism)
    count_dfs = [
        _compute_corpus_counts(blocks, order, level)
        for order in range(1, len(strengths) + 2)
    ]
    vocab_size = count_dfs[0].agg(F.sum("n_seen")).first()[0] or 0

    def score_group(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        return _score_block(block, block_counts, train_tokens, vocab_size, strengths)

    grouped_blocks, grouped_counts = (
        df.repartition(min(n_blocks or 1, max_tasks), "block").groupBy("block")
        for df in (blocks, union_all(count_dfs))
    )
    scored_df = grouped_blocks.cogroup(grouped_counts).applyInArrow(
        score_group, _SCORES_SCHEMA
    )
    return scored_df.withColumns(
        {
            "train_tokens": F.lit(train_tokens).cast("long"),
            "perplexity": F.pow(10.0, -F.col("score") / F.col("n_tokens")),
        }
    )


@dataclass(frozen=True)
class _AggregationLevel:
    """One level of the aggregation tree, where `senders` partition their counts into `ranges`.

    `load` is the number of hash ranges needed to hold all tokens in the corpus.
    """

    senders: int
    ranges: int
    load: float
    senders_per_group: int
    max_tasks: int

    @property
    def groups(self) -> int:
        return math.ceil(self.senders / self.senders_per_group)

    def cut(self, at_least: int = 1) -> _AggregationLevel:
        """Return a copy with the ranges subdivided finely enough to hold one group's tokens."""
        ranges_needed = max(self.load, at_least) / self.groups
        return replace(
            self, ranges=self.ranges * math.ceil(ranges_needed / self.ranges)
        )

    def above(self) -> _AggregationLevel:
        return replace(self, senders=self.groups).cut()

    def by_range(self, df: DataFrame) -> GroupedData:
        """Assign (group, range) pairs to tasks round-robin, ignoring the shuffle partition count."""
        n_tasks = min(self.groups * self.ranges, self.max_tasks)
        task_id = F.expr(f"int((group * {self.ranges} + hash_range) % {n_tasks})")
        partitioned_df = df.withColumn("task", task_id).repartitionById(n_tasks, "task")
        return partitioned_df.groupBy("task", "group", "hash_range")


def _compute_corpus_counts(
    blocks: DataFrame, order: int, level: _AggregationLevel
) -> DataFrame:
    """Return the corpus-wide training counts of each block's n-grams, by block and hash range.

    Each order is materialized before the next starts, so only one uses shuffle space at a time.
    """
    local_counts_df = blocks.select(
        "block", "trains", "tokens", "token_hashes"
    ).mapInArrow(
        partial(_count_block_ngrams, order=order, ranges=level.ranges),
        _LOCAL_COUNTS_SCHEMA,
    )
    totals_df = _aggregate_counts(local_counts_df, level)
    return totals_df.withColumnRenamed("sender", "block").withColumn(
        "order", F.lit(order)
    )


def _aggregate_counts(local_df: DataFrame, level: _AggregationLevel) -> DataFrame:
    """Return the corpus-wide n-gram totals for each row of local counts."""
    local_df = local_df.withColumn(
        "group", F.pmod(F.xxhash64("sender"), F.lit(level.groups))
    )
    if level.groups == 1:
        return materialize(
            level.by_range(local_df).applyInArrow(_sum_range_counts, _TOTALS_SCHEMA)
        )

    def merge_range(one_range: pa.Table) -> pa.Table:
        hashes, _, totals = _merge_counts(one_range)
        return pa.table(
            _partition_by_hash_range(
                one_range["group"][0].as_py(), hashes, totals, parent.ranges
            )
        )

    local_df = materialize(local_df)
    parent = level.above()
    parent_df = _aggregate_counts(
        level.by_range(local_df).applyInArrow(merge_range, _LOCAL_COUNTS_SCHEMA), parent
    )
    rekeyed_df = parent_df.withColumnsRenamed(
        {"sender": "group", "hash_range": "finer_range"}
    ).withColumn(
        "hash_range", F.expr(f"int(finer_range DIV {parent.ranges // level.ranges})")
    )
    cogrouped = level.by_range(local_df).cogroup(level.by_range(rekeyed_df))
    totals_df = materialize(cogrouped.applyInArrow(_propagate_totals, _TOTALS_SCHEMA))
    release(local_df, parent_df)
    return totals_df


def _tokenize_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for shard in shards(batches, block_bytes):
        words = TokenizedTexts.split(shard["text"].fill_null(""), LOWERCASE_TABLE)
        word_hashes = np.maximum(hash_strings(words.vocabulary), _LEAST_WORD_HASH)
        token_hashes, token_ids = np.unique(
            np.append(word_hashes, _END_HASH), return_inverse=True
        )
        train_mask = shard["trains"].to_numpy(zero_copy_only=False)
        list_offsets = [0, len(shard)]
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays(list_offsets, shard["doc_id"]),
                "trains": pa.ListArray.from_arrays(list_offsets, shard["trains"]),
                "n_tokens": [(words.counts + 1).sum()],
                "train_tokens": [(words.counts + 1)[train_mask].sum()],
                "tokens": [
                    compress(np.insert(token_ids[words.ids], words.bounds, END))
                ],
                "token_hashes": [compress(token_hashes)],
            }
        )


def _count_block_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, ranges: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams and training counts, sorted and partitioned by hash."""
    for block in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        tokens, token_hashes, sizes = _read_block(block)
        train_mask = np.append(False, np.repeat(block["trains"], sizes))
        positions, hashes = next(
            islice(ngram_hashes(tokens, token_hashes), order - 1, None)
        )
        hashes, ngram_ids = np.unique(hashes, return_inverse=True)
        counts = np.bincount(ngram_ids[train_mask[positions]], minlength=len(hashes))
        yield _partition_by_hash_range(block["block"], hashes, counts, ranges)


def _partition_by_hash_range(
    sender: int, hashes: np.ndarray, counts: np.ndarray, ranges: int
) -> pa.RecordBatch:
    """Encode sorted hashes and their counts as one row per non-empty hash range."""
    high_bits = (hashes >> np.uint64(32)).astype(np.int64)
    range_ids = (high_bits * ranges >> 32).astype(np.int32)
    is_start = run_starts(range_ids)
    offsets = np.append(np.flatnonzero(is_start), len(hashes))
    return pa.record_batch(
        {
            "sender": np.full(is_start.sum(), sender),
            "hash_range": range_ids[is_start],
            "high_gaps": to_varints(
                np.where(is_start, high_bits, np.diff(high_bits, prepend=0)), offsets
            ),
            "low_bits": pa.ListArray.from_arrays(offsets, hashes.astype(np.int32)),
            "counts": to_varints(counts, offsets),
        }
    )


def _merge_counts(one_range: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashes across senders, the inverse index, and the summed counts."""
    hashes, ngram_ids = np.unique(_decode_hashes(one_range), return_inverse=True)
    counts, _ = from_varints(one_range["counts"].combine_chunks())
    return hashes, ngram_ids, np.bincount(ngram_ids, counts).astype(np.int64)


def _sum_range_counts(one_range: pa.Table) -> pa.Table:
    _, ngram_ids, totals = _merge_counts(one_range)
    return _build_sender_totals(one_range, totals[ngram_ids], np.count_nonzero(totals))


def _propagate_totals(one_range: pa.Table, finer: pa.Table) -> pa.Table:
    _, ngram_ids = np.unique(_decode_hashes(one_range), return_inverse=True)
    totals, _ = from_varints(finer.sort_by("finer_range")["counts"].combine_chunks())
    return _build_sender_totals(
        one_range, totals[ngram_ids], finer["n_seen"].to_numpy().sum()
    )


def _build_sender_totals(
    one_range: pa.Table, totals: np.ndarray, n_seen: int
) -> pa.Table:
    """Return one row of totals per sender. Only the first row carries `n_seen`; the rest have 0."""
    offsets = sizes_to_offsets(
        one_range["low_bits"].combine_chunks().value_lengths().to_numpy()
    )
    return pa.table(
        {
            "sender": one_range["sender"],
            "hash_range": one_range["hash_range"],
            "counts": to_varints(totals, offsets),
            "n_seen": n_seen * (np.arange(len(one_range)) == 0),
        }
    )


def _decode_hashes(local_counts: pa.Table) -> np.ndarray:
    deltas, offsets = from_varints(local_counts["high_gaps"].combine_chunks())
    prefix_sums = sizes_to_offsets(deltas)
    high_bits = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    low_bits = local_counts["low_bits"].combine_chunks().flatten().to_numpy()
    return (high_bits << 32 | low_bits.view(np.uint32)).view(np.uint64)


def _score_block(
    block: pa.Table,
    block_counts: pa.Table,
    train_tokens: int,
    vocab_size: int,
    strengths: Sequence[float],
) -> pa.Table:
    (row,) = block.to_pylist()
    tokens, token_hashes, sizes = _read_block(row)
    sorted_counts = block_counts.sort_by(
        [("order", "ascending"), ("hash_range", "ascending")]
    )
    all_counts, row_offsets = from_varints(sorted_counts["counts"].combine_chunks())
    order_starts = np.searchsorted(
        sorted_counts["order"].to_numpy(), range(2, len(strengths) + 2)
    )
    counts = np.split(all_counts, row_offsets[order_starts])

    unigram_probs = unigram_probabilities(counts[0], train_tokens, vocab_size)
    automaton = BackoffAutomaton.covering(
        tokens, token_hashes, counts, unigram_probs, strengths
    )
    scored_tokens = tokens[1:]
    doc_offsets = sizes_to_offsets(sizes)
    return pa.table(
        {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "trained_on": row["trains"],
            "n_tokens": sizes,
            "n_known": row_sums(counts[0][scored_tokens] > 0, doc_offsets),
            "unigram_score": row_sums(
                np.log10(unigram_probs)[scored_tokens], doc_offsets
            ),
            "score": row_sums(automaton.traverse(tokens)[1:], doc_offsets),
        }
    )


def _read_block(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's token stream, the hash of each token id, and each text's token count."""
    tokens = decompress(block["tokens"])
    sizes = np.diff(np.flatnonzero(tokens == END))
    return tokens, decompress(block["token_hashes"]).view(np.uint64), sizes
