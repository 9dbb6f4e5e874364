"""Pack document pieces into fixed-length sequences with the minimum bin slack heuristic.

Each sequence starts with the longest remaining piece. A subset-sum table over the other lengths,
stored as an integer bitset, then finds the combination with the least unused capacity (Gupta and
Ho, 1999; Fleszar and Hindi, 2002). Pieces of equal length are interchangeable, so the whole corpus
is planned from its length histogram, and each combination is reused as often as the histogram
allows. The plan's size depends only on the sequence length. Spark then assigns the actual pieces
according to the plan.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.distributed.running import with_running_aggregate
from gaugebook.folders import materialize

SEQUENCE_TOKENS = 2048

_PLAN_SCHEMA = "length long, first_rank long, end_rank long, uses long, first_sequence long, first_offset long"


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add a `sequence_id` and a gapless `offset` to rows of (doc_id, piece, length, ...).

    Every row is assigned exactly once, including duplicate rows and null ids. Pieces of equal
    length are assigned in (doc_id, piece) order. Existing `sequence_id` and `offset` columns are
    replaced. Raises ValueError if a length is null or not between 1 and `capacity`. Empty input
    returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id = F.monotonically_increasing_id().alias("row")
    row_struct = F.struct("*").alias("whole")
    indexed = materialize(
        pieces.select(row_id, "doc_id", "piece", "length", row_struct)
    )
    if not indexed.where(f"(length BETWEEN 1 AND {capacity}) IS NOT TRUE").isEmpty():
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    histogram = dict(indexed.groupBy("length").count().collect())
    plan = pieces.sparkSession.createDataFrame(
        list(_build_packing_plan(histogram, capacity)), _PLAN_SCHEMA
    )

    piece_keys = indexed.drop("whole")
    order_cols = ["doc_id", "piece", "row"]
    ranked = with_running_aggregate(
        piece_keys, "rank", F.sum, F.lit(1), keys=["length"], order=order_cols
    )
    assignments = (
        ranked.fillna({"rank": 0})
        .join(F.broadcast(plan), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row",
            "first_sequence + (rank - first_rank) DIV uses AS sequence_id",
            "first_offset + (rank - first_rank) % uses * length AS offset",
        )
    )
    return indexed.join(assignments, "row").select("whole.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with n_tokens, concatenated `ids` and its `pieces`' offsets."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def minimum_slack_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (length combination, bin count) pairs until the length histogram is exhausted."""
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining := +remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        combination = Counter(
            [longest, *_solve_subset_sum(remaining, capacity - longest)]
        )
        remaining[longest] += 1
        n_bins = min(
            remaining[length] // count for length, count in combination.items()
        )
        remaining.subtract(
            {length: count * n_bins for length, count in combination.items()}
        )
        yield combination, n_bins


def _solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> list[int]:
    """Return the lengths with the largest sum that does not exceed `capacity`.

    `length_counts` is ordered longest first, which saves the short lengths for later bins. Bit s of
    `reachable` is set if some subset of the lengths tried so far sums to s.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts.items():
        if reachable >> capacity:
            break
        for _ in range(min(count, capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask

    subset, total = [], reachable.bit_length() - 1
    for length, reachable_before in reversed(history):
        if not (reachable_before >> total) & 1:
            subset.append(length)
            total -= length
    return subset


def _build_packing_plan(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a row per combination and length, mapping piece ranks to sequences and offsets."""
    assigned, sequence_id = Counter(), 0
    for combination, n_bins in minimum_slack_bins(histogram, capacity):
        offset = 0
        for length, count in combination.items():
            yield length, assigned[length], assigned[
                length
            ] + count * n_bins, count, sequence_id, offset
            assigned[length] += count * n_bins
            offset += count * length
        sequence_id += n_bins
