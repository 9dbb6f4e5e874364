"""Connected components for graphs of any diameter and component size.

Each iteration applies the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), which shorten paths geometrically and never add edges. Edges are
also contracted locally within each partition, and converged components are removed from the active
set, so later iterations process only the few long paths.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.distributed.joins import Salting, salted_join
from gaugebook.folders import materialize, release
from gaugebook.frames import union_all

EDGES_PER_TASK = 250_000


def connected_components(
    input_edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` that has an edge (a, b) to another node with its `component`.

    A component is identified by its smallest node.
    """
    contract = partial(_contract_partitions, edges_per_task=edges_per_task)
    edges = materialize(
        _normalise_edges(input_edges.selectExpr("greatest(a, b)", "least(a, b)"))
    )
    converged_stars = []
    while True:
        edges = _apply_step(edges, contract)
        unconverged_nodes = _find_unconverged_nodes(edges)
        if unconverged_nodes.isEmpty():
            break
        active_parents = materialize(
            salted_join(edges, unconverged_nodes, ["node"], "left_semi")
            .select("parent")
            .union(unconverged_nodes)
            .distinct()
        )
        parent_salting = Salting.measure(edges, ["parent"])
        converged_stars.append(
            materialize(parent_salting.join(edges, active_parents, "left_anti"))
        )
        active_edges = _apply_step(
            edges, partial(parent_salting.join, facts=active_parents, how="left_semi")
        )
        release(active_parents)
        edges = _apply_step(_apply_step(active_edges, _large_star), _small_star)

    stars = union_all([*converged_stars, edges])
    roots = stars.selectExpr("parent AS node", "parent").distinct()
    return stars.union(roots).withColumnRenamed("parent", "component")


def _apply_step(edges: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply `step`, materialize the result and release the input edges."""
    next_edges = materialize(step(edges))
    release(edges)
    return next_edges


def _normalise_edges(pairs: DataFrame) -> DataFrame:
    """Convert (larger, smaller) pairs to distinct (node, parent) edges, dropping self-loops."""
    return pairs.toDF("node", "parent").where("node != parent").distinct()


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with a parent and degree > 1. A component with none has converged to a star."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    node_flags = endpoints.groupBy("node").agg(
        F.expr("any(has_parent) AND count(*) > 1").alias("tangled")
    )
    return node_flags.where("tangled").select("node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node to the smallest node among its parent and that parent's neighbours."""
    min_parents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("smallest")
    )
    joined = salted_join(edges, min_parents, ["parent"], "left")
    return _normalise_edges(joined.select("node", F.coalesce("smallest", "parent")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    return _normalise_edges(
        salted_join(edges, min_parents, ["node"]).drop("node").union(min_parents)
    )


def _contract_partitions(edges: DataFrame, edges_per_task: int) -> DataFrame:
    # Edges need no co-location, so use round-robin partitioning to balance the tasks.
    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    return edges.repartition(num_partitions).mapInArrow(_union_find_stars, edges.schema)


def _union_find_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Use union-find to replace a partition's edges with stars that have the same connectivity."""
    parents = {}

    def find_root(node):
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for batch in batches:
        for edge in zip(batch["node"].to_pylist(), batch["parent"].to_pylist()):
            smaller, larger = sorted(map(find_root, edge))
            if smaller != larger:
                parents[larger] = smaller
    if parents:
        yield pa.record_batch(
            [list(parents), list(map(find_root, parents))], schema=batch.schema
        )
