"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

from random import Random

import numpy as np
from xxhash import xxh64_intdigest

from gaugebook.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_text,
    collect_retained_docs,
    split_words,
)
from tests.support.compare import assert_same_rows

ORIGINAL_TEXT = generate_text(1, 900)
ROWS = [
    *((i, generate_text(i, i)) for i in range(2, 30)),
    *((100 + i, f"{ORIGINAL_TEXT} {generate_text(i, i)}") for i in range(40)),
    (200, ORIGINAL_TEXT.upper().replace(" ", "\n ")),
    (None, ORIGINAL_TEXT),
    *EDGE_CASE_ROWS,
]


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def reference_groups(fingerprints: list[int]) -> dict[int, frozenset]:
    values = np.array(fingerprints)
    close_pairs = np.argwhere(
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= 3
    )
    return find_connected_components(fingerprints, values[close_pairs].tolist())


def test_groups_match_brute_force_and_deduplication_keeps_one_row_per_group(spark):
    fingerprints = [reference_fingerprint(text) for _, text in ROWS]
    groups = reference_groups(fingerprints)
    expected = []
    for (doc_id, _), fingerprint in zip(ROWS, fingerprints):
        ids = [
            other_id
            for (other_id, _), value in zip(ROWS, fingerprints)
            if value in groups[fingerprint]
        ]
        min_id = min(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        expected.append((doc_id, fingerprint, min_id, len(ids)))
    assert max(map(len, groups.values())) > 3

    docs_df = make_corpus_df(spark, ROWS)
    assert_same_rows(find_near_duplicate_groups(docs_df), expected)
    retained = collect_retained_docs(drop_near_duplicates(docs_df), docs_df)
    min_id_by_group = {
        groups[fingerprint]: min_id for _, fingerprint, min_id, _ in expected
    }
    assert len(retained) == len(min_id_by_group)
    assert {
        groups[fingerprints[ROWS.index(row)]]: row[0] for row in retained
    } == min_id_by_group


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = Random(3)
    centre = rng.getrandbits(64) | 1 << 63
    bit_positions = [63, *rng.sample(range(63), 23)]
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(bit_positions, 5))
        for _ in range(250)
    }
    chain = [(1 << length) - 1 for length in (*range(0, 31, 3), *range(34, 64, 3))]
    fingerprints = [to_signed_int64(value) for value in (*cluster, *chain)]
    df = spark.createDataFrame(
        [(value,) for value in fingerprints * 2], "fingerprint long"
    )
    edges = link_fingerprints(
        df, SimHashConfig(key_blocks=1, bucket_limit=16)
    ).collect()
    assert find_connected_components(fingerprints, edges) == reference_groups(
        fingerprints
    )
