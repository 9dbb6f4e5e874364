"""Exact k-nearest-neighbour search in a few dimensions, using equi-joins instead of a cross join.

Points are indexed along a Z-order curve. Adjacent points on the curve are usually close in space,
so they give each point k initial candidates and hence a search radius. Ranges of consecutive
indices form a bounding box tree. Each point traverses only the boxes that intersect its radius,
with one equi-join per level. The fanout is fixed regardless of data skew, and a point with k exact
duplicates has radius 0 and skips the search.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.distributed.running import with_running_aggregate
from gaugebook.folders import materialize
from gaugebook.frames import named_struct

_TREE_FANOUT = 16
_Z_ORDER_BLOCK_SIZE = 4_096

# Tree levels with at most this many boxes (a few doubles each) are broadcast; others are shuffled.
_MAX_BROADCAST_BOXES = 100_000


def nearest_neighbours(
    points: DataFrame, key: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return each point's k nearest neighbours as `key`, `place`, `neighbour_id` and `distance`."""
    points = materialize(points.select(key, *axes))
    count, *bounds = points.agg(
        F.count("*"), *(F.array(F.min(axis), F.max(axis)) for axis in axes)
    ).first()
    encoded = points.withColumn("code", _z_order(axes, bounds) if count else F.lit(0))
    indexed = with_running_aggregate(
        encoded, "number", F.sum, F.lit(1), order=["code", key]
    )
    candidates = materialize(
        _with_initial_candidates(indexed.fillna(0, ["number"]), key, axes, k)
    )

    queries = candidates.select(
        key, *axes, F.array_max("seeds.squared").alias("radius")
    )
    within_radius = _descend(queries.where("radius > 0"), candidates, key, axes, count)
    # The search already returns the candidates inside the radius, so add only those exactly on it.
    on_radius = F.expr("filter(seeds, seed -> seed.squared = array_max(seeds.squared))")
    rank = F.row_number().over(
        Window.partitionBy(key).orderBy("squared", "neighbour_id")
    )
    return (
        candidates.select(key, F.inline(on_radius))
        .unionByName(within_radius)
        .withColumn("place", rank)
        .where(F.col("place") <= k)
        .selectExpr(
            key, "bigint(place) AS place", "neighbour_id", "sqrt(squared) AS distance"
        )
    )


def _z_order(axes: Sequence[str], bounds: Sequence[Sequence[float]]) -> Column:
    """Compute a point's Z-order (Morton) code by interleaving its uniform grid coordinate bits."""
    bits = 60 // len(axes)
    extent = max(high - low for low, high in bounds) or 1.0
    shifted_bits = (
        f"aggregate(sequence(0, {bits - 1}), 0L, (code, i) -> code + shiftleft("
        f"bigint(getbit(bigint(({axis} - {low!r}D) / {extent!r}D * {2**bits - 1}), i)), "
        f"i * {len(axes)} + {offset}))"
        for offset, (axis, (low, _)) in enumerate(zip(axes, bounds))
    )
    return F.expr(" + ".join(shifted_bits))


def _with_initial_candidates(
    indexed: DataFrame, key: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Add `seeds`: the k nearest candidates among the 2k points on either side in Z-order."""
    overlap = 2 * k
    block_size = max(_Z_ORDER_BLOCK_SIZE, 4 * k)

    def to_candidate(other: Column) -> Column:
        squared_distance = _sum_of_squares(other[axis] - F.col(axis) for axis in axes)
        return named_struct(squared=squared_distance, neighbour_id=other[key])

    # Points near a block boundary are replicated into the adjacent block.
    blocks = F.expr(
        f"sequence((number - {overlap}) div {block_size}, (number + {overlap}) div {block_size})"
    )
    window = (
        Window.partitionBy("block").orderBy("number").rowsBetween(-overlap, overlap)
    )
    others = F.filter("nearby", lambda other: other[key] != F.col(key))
    candidates = F.slice(F.sort_array(F.transform(others, to_candidate)), 1, k)
    return (
        indexed.withColumn("block", F.explode(blocks))
        .withColumn("nearby", F.collect_list(F.struct(key, *axes)).over(window))
        .where(f"block = number div {block_size}")
        .select(key, *axes, "number", candidates.alias("seeds"))
    )


def _descend(
    queries: DataFrame, points: DataFrame, key: str, axes: Sequence[str], count: int
) -> DataFrame:
    """Traverse the tree to pair each query with all other points strictly inside its radius."""
    squared_distance = _sum_of_squares(
        F.expr(f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0)")
        for axis in axes
    )
    in_radius = squared_distance < F.col("radius")
    is_child = F.expr(f"number = child div {_TREE_FANOUT}")

    box_size = 1
    while box_size * _TREE_FANOUT < count:
        box_size *= _TREE_FANOUT
    # Each query checks all of the few top-level boxes, then the children of those it intersects.
    queries = queries.withColumn(
        "number", F.expr(f"explode(sequence(0L, {count // box_size}))")
    )
    join_condition = F.expr("number = child")
    while box_size > 1:
        boxes = points.groupBy(F.expr(f"number div {box_size}").alias("child")).agg(
            *(F.min(axis).alias(f"low_{axis}") for axis in axes),
            *(F.max(axis).alias(f"high_{axis}") for axis in axes),
        )
        if count / box_size <= _MAX_BROADCAST_BOXES:
            boxes = F.broadcast(boxes)
        matched = queries.join(boxes, join_condition & in_radius)
        queries = matched.selectExpr(key, *axes, "radius", "child AS number")
        join_condition = is_child
        box_size //= _TREE_FANOUT

    leaves = points.selectExpr(
        "number AS child",
        f"{key} AS neighbour_id",
        *(f"{axis} AS {bound}_{axis}" for axis in axes for bound in ("low", "high")),
    )
    return (
        queries.join(leaves, join_condition & in_radius)
        .where(f"{key} != neighbour_id")
        .select(key, squared_distance.alias("squared"), "neighbour_id")
    )


def _sum_of_squares(differences: Iterable[Column]) -> Column:
    return reduce(operator.add, (difference * difference for difference in differences))
