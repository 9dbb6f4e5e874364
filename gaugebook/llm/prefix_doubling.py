"""Build a distributed suffix array with longest common prefixes, using only DataFrame operations.

The input holds many sequences, with one row per element: its `position` (consecutive within a
sequence), its `symbol` (a non-negative long), and the number of elements `remaining` in its
sequence, including itself.

Pass k ranks the first 2**k symbols of every suffix by sorting pairs of the previous ranks (Manber
and Myers, 1993). Pairs are deduplicated before sorting and their ranks are joined back on a salted
key, so even a skewed pair that makes up a third of the input is spread across all tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.distributed.running import with_running_aggregate
from gaugebook.folders import materialize, release
from gaugebook.frames import union_all
from gaugebook.session import get_parallelism

_END_SENTINEL_RANK = -1


def rank_prefixes(elements: DataFrame) -> DataFrame:
    """Return (position, remaining, ranks) per suffix; `ranks[k]` ranks its first 2**k symbols.

    Ranks are appended until they cover the whole suffix, so the arrays sort in suffix order.
    Fully ranked sequences are excluded from later passes, which therefore process few rows.
    """
    sequence_window = Window.partitionBy(
        F.col("position") + F.col("remaining")
    ).orderBy("position")
    max_length = elements.agg(F.max("remaining")).first()[0] or 1
    active = elements.select(
        "position",
        "remaining",
        F.first("remaining").over(sequence_window).alias("length"),
        F.col("symbol").alias("rank"),
        F.array("symbol").alias("ranks"),
    )
    completed, intermediates = [], []
    for width in (2**k for k in range((max_length - 1).bit_length())):
        completed.append(active.where(F.col("length") <= width))
        pairs = active.where(F.col("length") > width).withColumn(
            "next_rank", F.lead("rank", width, _END_SENTINEL_RANK).over(sequence_window)
        )
        reranked = _with_pair_rank(pairs)
        ranks = F.expr(
            f"if(remaining > {width}, array_append(ranks, doubled), ranks) AS ranks"
        )
        active = materialize(
            reranked.select(
                "position", "remaining", "length", F.col("doubled").alias("rank"), ranks
            )
        )
        intermediates.append(active)
    ranked = materialize(
        union_all([*completed, active]).select("position", "remaining", "ranks")
    )
    release(*intermediates)
    return ranked


def build_suffix_array(ranked: DataFrame, starts: DataFrame) -> DataFrame:
    """Return the suffix array for the `position` values in `starts`, as (slot, position, lcp).

    `slot` is the zero-based index in sorted order. `lcp` is the length of the longest common prefix
    with the suffix in the previous slot.
    """
    selected = ranked.join(starts, "position", "left_semi")
    slots = with_running_aggregate(
        selected, "slot", F.sum, F.lit(1), order=["ranks", "position"]
    )
    slots = materialize(slots.fillna({"slot": 0}))
    previous = _add_other_prefix(slots).withColumn("slot", F.col("slot") + 1)
    pairs = slots.join(previous, "slot", "left").withColumn("lcp", F.lit(0))

    # Each iteration skips a pair's longest matching power-of-two block, adding one bit to its LCP.
    completed = []
    while True:
        compared = materialize(_skip_common_block(pairs))
        completed.append(compared.where("NOT may_go_on"))
        pending = compared.where("may_go_on")
        if pending.isEmpty():
            break
        pairs = pending.join(ranked, "position").join(
            _add_other_prefix(ranked), "other_position"
        )
    release(slots)
    return union_all(completed).selectExpr("slot", "position - lcp AS position", "lcp")


def _with_pair_rank(pairs: DataFrame) -> DataFrame:
    """Add a long column `doubled` with the same ordering as (rank, next_rank)."""
    pair_cols = ["rank", "next_rank"]
    n_salts = get_parallelism(pairs.sparkSession)
    salted = pairs.withColumn("salt", F.pmod(F.xxhash64("position"), F.lit(n_salts)))
    join_key = [*pair_cols, "salt"]
    sorted_keys = (
        salted.select(join_key)
        .distinct()
        .repartitionByRange(*pair_cols)
        .sortWithinPartitions(join_key)
    )
    # Each window partition has at most one row per salt, and the window needs no extra shuffle.
    ranks = sorted_keys.withColumn(
        "doubled", F.monotonically_increasing_id()
    ).withColumn("doubled", F.min("doubled").over(Window.partitionBy(*pair_cols)))
    return salted.join(ranks, join_key)


def _add_other_prefix(suffixes: DataFrame) -> DataFrame:
    columns = ("position", "remaining", "ranks")
    return suffixes.withColumnsRenamed({name: f"other_{name}" for name in columns})


def _skip_common_block(pairs: DataFrame) -> DataFrame:
    matching_levels_sql = (
        "size(filter(zip_with(ranks, other_ranks, (a, b) -> a = b), same -> same))"
    )
    block_size_sql = "if(levels > 0, least(shiftleft(1L, levels - 1), remaining), 0L)"
    return (
        pairs.withColumn("levels", F.expr(matching_levels_sql))
        .withColumn("block", F.expr(block_size_sql))
        .selectExpr(
            "slot",
            "position + block AS position",
            "other_position + block AS other_position",
            "lcp + block AS lcp",
            "block > 1 AND block < least(remaining, other_remaining) AS may_go_on",
        )
    )
