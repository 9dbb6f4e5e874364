"""Near-duplicate detection with 64-bit SimHash fingerprints and pigeonhole blocking.

As in Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007), a fingerprint is split into
`max_distance + key_blocks` blocks. Two fingerprints within `max_distance` match on at least
`key_blocks` blocks, so they share the bucket keyed by that combination, where their Hamming
distance is verified. Identical fingerprints are deduplicated before the search, and oversized
buckets are split recursively using the same scheme.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gaugebook.distributed.components import connected_components
from gaugebook.distributed.joins import Salting, salted_join
from gaugebook.folders import materialize
from gaugebook.frames import union_all
from gaugebook.llm.arrays import sizes_to_offsets, offsets_to_row_ids, ranges
from gaugebook.llm.shards import (
    DOCUMENT_KEY,
    annotate,
    apply_preserving_columns,
    text_hash,
)
from gaugebook.llm.words import LOWERCASE_TABLE, TokenizedTexts, text_bytes
from gaugebook.session import get_parallelism

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42

_BUCKET_KEY = ["mask", "masked"]


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash near-duplicate detection.

    Fingerprints are computed from shingles of `shingle_words` words and match when their Hamming
    distance is at most `max_distance`.

    The other two settings only affect performance. Increasing `key_blocks` produces more, smaller
    buckets, and buckets with more than `bucket_limit` fingerprints are split before comparison.
    """

    shingle_words: int = 3
    max_distance: int = 3
    key_blocks: int = 3
    bucket_limit: int = 1024


DEFAULT_SIMHASH_CONFIG = SimHashConfig()


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = DEFAULT_SIMHASH_CONFIG
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` for each input row.

    `component_id` is the smallest doc_id in the connected component; it is null only if all of the
    component's IDs are null. Null, empty and whitespace-only texts have fingerprint zero and so
    form one group, as do duplicate rows. Long texts are not truncated. Empty input produces empty
    output, and other columns are ignored regardless of their names.
    """
    labeled_df = materialize(_assign_components(docs, config))
    component_stats_df = materialize(
        labeled_df.groupBy("component").agg(
            F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
        )
    )
    joined_df = Salting.from_counts(
        component_stats_df, ["component"], "component_size"
    ).join(labeled_df, component_stats_df)
    return joined_df.select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = DEFAULT_SIMHASH_CONFIG
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest doc_id.

    Null IDs sort last. Ties are broken by text hash, and an arbitrary row is kept if both the ID
    and the hash are equal. All other columns are preserved regardless of their names.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
        min_keys_df = (
            _assign_components(df, config)
            .groupBy("component")
            .agg(F.min(sort_key).alias("key"))
        )
        # Duplicate rows are combined before the only shuffle of the texts, which the join reuses.
        distinct_df = (
            df.select("*", text_hash())
            .withColumn("key", sort_key)
            .dropDuplicates(["key"])
        )
        return distinct_df.join(
            materialize(min_keys_df.select("key")), "key", "left_semi"
        )

    return apply_preserving_columns(docs, ["doc_id", "text"], deduplicate)


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each row's SimHash `fingerprint`: the bits set in more than half its shingle hashes.

    ASCII letters are lowercased and text is tokenized on ASCII whitespace. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    keyed_df = docs.select("doc_id", "text", text_hash())
    return annotate(keyed_df, fingerprint_fn, "fingerprint long", DOCUMENT_KEY)


def link_fingerprints(
    fingerprints_df: DataFrame, config: SimHashConfig = DEFAULT_SIMHASH_CONFIG
) -> DataFrame:
    """Return edges (a, b) between `fingerprint` values that belong to the same group.

    The edges yield the same connected components as the set of all pairs within `max_distance`.
    """
    # A bucket larger than this is guaranteed to have enough varying bits to be split again.
    max_bucket_size = max(config.bucket_limit, 2**config.max_distance)
    distinct_df = materialize(fingerprints_df.select("fingerprint").distinct())
    # Repartition explicitly: Spark sees only eight bytes per row, not the fan-out of the explode.
    repartitioned_df = distinct_df.repartition(
        get_parallelism(distinct_df.sparkSession), "fingerprint"
    )
    entries_df = repartitioned_df.withColumn("mask", F.explode(_block_masks(config)))
    bucket_dfs = []
    while True:
        entries_df = entries_df.withColumn("masked", F.expr("fingerprint & mask"))
        varying_bits = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias(
            "varying"
        )
        bucket_stats_df = entries_df.groupBy(*_BUCKET_KEY).agg(
            F.count("*").alias("size"), varying_bits
        )
        oversized_df = materialize(
            bucket_stats_df.where(F.col("size") > max_bucket_size)
        )
        salting = Salting.from_counts(oversized_df, _BUCKET_KEY, "size")
        buckets_within_limit = salting.join(
            entries_df, oversized_df, "left_anti"
        ).groupBy(*_BUCKET_KEY)
        bucket_dfs.append(
            buckets_within_limit.agg(F.collect_list("fingerprint").alias("members"))
        )
        if oversized_df.isEmpty():
            break
        refined_mask = F.explode(_refine_masks(config.max_distance + 1)).alias("mask")
        split_df = salting.join(entries_df, oversized_df).select(
            "fingerprint", refined_mask
        )
        entries_df = materialize(split_df.distinct())

    candidates_df = union_all(bucket_dfs).select("members").where("size(members) > 1")
    return candidates_df.mapInArrow(
        partial(_verify_candidate_pairs, max_distance=config.max_distance),
        "a long, b long",
    )


def _assign_components(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's key, fingerprint and `component` (the smallest fingerprint in its group)."""
    fingerprints_df = materialize(fingerprint_documents(docs, config.shingle_words))
    components_df = connected_components(link_fingerprints(fingerprints_df, config))
    component_lookup_df = components_df.withColumnRenamed("node", "fingerprint")
    joined_df = salted_join(
        fingerprints_df, component_lookup_df, ["fingerprint"], "left"
    )
    return joined_df.withColumn("component", F.coalesce("component", "fingerprint"))


def _block_masks(config: SimHashConfig) -> Column:
    """Return an array column with one bitmask per combination of `key_blocks` blocks."""
    num_blocks = config.max_distance + config.key_blocks
    blocks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = np.array(
        [sum(combination) for combination in combinations(blocks, config.key_blocks)],
        np.uint64,
    )
    return F.lit(masks.view(np.int64))


def _refine_masks(blocks: int) -> Column:
    """Return masks that each cover a bucket's constant bits plus one block of its `varying` bits."""
    varying_bits_sql = (
        f"filter(sequence(0, {FINGERPRINT_BITS - 1}), bit -> bit_get(varying, bit) = 1)"
    )
    block_bits_sql = f"filter({varying_bits_sql}, (bit, i) -> i % {blocks} = block)"
    mask_sql = f"aggregate({block_bits_sql}, ~varying, (so_far, bit) -> so_far | shiftleft(1L, bit))"
    return F.expr(f"transform(sequence(0, {blocks - 1}), block -> {mask_sql})")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> dict[str, np.ndarray]:
    hashes, shingle_counts = _hash_shingles(
        TokenizedTexts.split(texts, LOWERCASE_TABLE), shingle_words
    )
    bin_offsets = offsets_to_row_ids(sizes_to_offsets(shingle_counts)) * 256
    byte_to_bits = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_values in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return {
        "fingerprint": np.packbits(majority_bits, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def _hash_shingles(
    words: TokenizedTexts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the number of shingles per text."""
    empty, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
    delimited_words = pc.binary_join_element_wise(words.vocabulary, empty, space).take(
        words.ids
    )
    data, offsets = text_bytes(delimited_words)
    shingle_counts = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    word_starts = ranges(words.bounds[:-1], shingle_counts)
    word_ends = np.minimum(
        word_starts + shingle_words, np.repeat(words.bounds[1:], shingle_counts)
    )
    buffer = data.tobytes()
    spans = zip(memoryview(offsets[word_starts]), memoryview(offsets[word_ends] - 1))
    hashes = (xxh64_intdigest(buffer[start:end], SHINGLE_SEED) for start, end in spans)
    return np.fromiter(hashes, np.uint64, len(word_starts)), shingle_counts


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each bucket and emit at most one edge per fingerprint per batch."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        bucket_sizes = batch["members"].value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        nodes, node_ids = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        left_idx = np.arange(len(members))
        for offset in range(1, bucket_sizes.max(initial=0)):
            left_idx = left_idx[left_idx + offset < bucket_ends[left_idx]]
            hamming_distance = np.bitwise_count(
                (members[left_idx] ^ members[left_idx + offset]).view(np.uint64)
            )
            match_idx = left_idx[hamming_distance <= max_distance]
            _union_pairs(roots, node_ids[match_idx], node_ids[match_idx + offset])
        non_root_idx = np.flatnonzero(nodes[roots] != nodes)
        yield pa.record_batch(
            {"a": nodes[non_root_idx], "b": nodes[roots[non_root_idx]]}
        )


def _union_pairs(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each (a, b) pair in place, using union-find with full path compression."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
