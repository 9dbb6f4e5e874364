"""PCA whitening: project embeddings onto their principal axes and scale each to unit variance.

The covariance matrix is never formed, as that would square the condition number and lose the small
components. Each task reduces its centred rows to a triangular factor by blockwise QR, the factors
are merged by tree reduction, and the final dimension x dimension factor is decomposed by SVD.

Input rows are (vec_id, embedding). A vector is invalid and dropped if it is null, contains a null,
NaN or infinite entry, or differs from the most common length (ties go to the longest). Duplicate
rows are not removed, a null vec_id is passed through, and other columns are ignored regardless of
their names. Empty input produces no components and no rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from gaugebook.folders import Folder, materialize_and_measure, release
from gaugebook.llm.bidiagonal import Bidiagonal

FACTORS_PER_MERGE = 16

_BLOCK_ROWS = 2_048
_MODEL_FILE = "whitening.json"


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on `count` vectors, whose element-wise sum is `sums`.

    Column k of `directions` is the axis of component k + 1, with its largest entry positive.
    `spreads` holds the population standard deviations along the axes in descending order, and
    `explained` the explained variance ratios. Zero-variance axes are omitted.
    """

    count: int
    sums: np.ndarray
    mean: np.ndarray
    directions: np.ndarray
    spreads: np.ndarray
    explained: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of each row."""
        return (vectors - self.mean) @ self.directions / self.spreads

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a folder, so that later jobs can project vectors into the same space.

        The write is atomic. Raises FileExistsError if the folder already contains a model, because
        stored vectors depend on it.
        """
        folder = Folder(spark, path)
        if (folder / _MODEL_FILE).exists():
            raise FileExistsError(f"{path} already holds a whitening")
        fields = {
            name: np.asarray(value).tolist() for name, value in vars(self).items()
        }
        staging_dir = folder.make_workspace("_draft")
        staging_dir.write_text(_MODEL_FILE, json.dumps(fields))
        staging_dir.move_files([_MODEL_FILE], folder)
        staging_dir.discard()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        """Load a model written by `save`, with no loss of precision."""
        fields = json.loads(Folder(spark, path).read_text(_MODEL_FILE))
        count = fields.pop("count")
        arrays = {name: np.array(values) for name, values in fields.items()}
        shape = len(arrays["mean"]), len(arrays["spreads"])
        return cls(
            count, **arrays | {"directions": arrays["directions"].reshape(shape)}
        )


def fit_whitening(vectors: DataFrame, components: int | None = None) -> WhiteningModel:
    """Fit the top `components` (all by default) in two passes over the valid vectors.

    Components with equal variance get an arbitrary orthonormal basis of their shared subspace.
    """
    count, sums = _count_and_sum_vectors(vectors)
    if not count:
        return WhiteningModel(0, sums, sums, np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    approx_mean = sums / count
    r_factor = _compute_r_factor(
        vectors, len(approx_mean), lambda block: block - approx_mean, len(approx_mean)
    )
    mean = approx_mean + r_factor[0, 1:] / r_factor[0, 0]
    scale = np.abs(r_factor[:, 1:]).max() or 1.0

    bidiagonal = Bidiagonal.of(r_factor[1:, 1:] / scale)
    singular_values = bidiagonal.singular_values()
    tolerance = (
        np.finfo(np.float64).eps
        * len(singular_values)
        * np.sqrt(count)
        * max(singular_values[0], 1)
    )
    top_values = singular_values[singular_values > tolerance][:components]
    directions = bidiagonal.right_vectors(top_values)
    directions *= np.sign(
        directions[np.abs(directions).argmax(axis=0), np.arange(len(top_values))]
    )
    std_devs = top_values * (scale / np.sqrt(count))
    return WhiteningModel(
        count,
        sums,
        mean,
        directions,
        std_devs,
        top_values**2 / np.sum(singular_values**2),
    )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return the vec_id and whitened `embedding` of every valid vector.

    Requires no shuffle and supports streaming DataFrames.
    """
    project = partial(_whiten_block, model=model)
    return _map_blocks(vectors, len(model.mean), project, "embedding array<double>")


def identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    On the training vectors this is rounding error; on other data it measures drift.
    """
    if not (components := len(model.spreads)):
        return 0.0
    r_factor = _compute_r_factor(vectors, len(model.mean), model.apply, components)
    covariance = r_factor[1:, 1:].T @ r_factor[1:, 1:] / (r_factor[0, 0] ** 2 or 1)
    return float(np.abs(covariance - np.eye(components)).max())


def build_whitening_report(
    vectors: DataFrame, components: int | None = None
) -> DataFrame:
    """Whiten quantised vectors and return one row per vector and 1-based `component`.

    Each row has the `whitened` value, the vector count `n`, the component's `explained` variance
    ratio and the measured `identity_error`. `deviation` is n^2 times the vector's squared distance
    from the mean: an exact integer for ranking outliers, or null on 64-bit overflow.
    """
    if not isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType):
        raise TypeError(
            "exact deviations need vectors of integers; use whiten for others"
        )
    model = fit_whitening(vectors, components)

    def compute_columns(block: np.ndarray) -> dict[str, pa.Array]:
        return {
            "deviation": _compute_deviations(block, model),
            **_whiten_block(block, model),
        }

    output_ddl = "deviation long, embedding array<double>"
    whitened = _map_blocks(vectors, len(model.mean), compute_columns, output_ddl)
    variance_ratios = F.array(*map(F.lit, model.explained.tolist())).cast(
        "array<double>"
    )
    return whitened.select(
        "*", F.posexplode("embedding").alias("axis", "whitened")
    ).select(
        "vec_id",
        (F.col("axis") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(variance_ratios, F.col("axis")).alias("explained"),
        F.lit(identity_error(vectors, model)).alias("identity_error"),
    )


def _count_and_sum_vectors(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Return the count and element-wise sum of the valid vectors. Integer sums are exact."""
    # Spark orders NaN above infinity. A null entry makes array_contains null, which drops the row.
    is_finite = """array_min(embedding) > double('-inf') AND array_max(embedding) < double('inf')
        AND NOT array_contains(cast(embedding AS array<double>), double('nan'))"""
    top_group = (
        vectors.where(is_finite)
        .select(F.size("embedding").alias("length"), F.posexplode("embedding"))
        .groupBy("length", "pos")
        .agg(F.count("*").alias("vectors"), F.sum("col").alias("total"))
        .groupBy("length", "vectors")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
                "sums"
            )
        )
        .orderBy(F.desc("vectors"), F.desc("length"))
        .first()
    )
    return (
        (top_group["vectors"], np.array(top_group["sums"]))
        if top_group
        else (0, np.zeros(0))
    )


def _compute_r_factor(
    vectors: DataFrame,
    dimension: int,
    transform: Callable[[np.ndarray], np.ndarray],
    output_dim: int,
) -> np.ndarray:
    """Return the R factor of the QR factorisation of the transformed vectors.

    A column of ones is prepended; eliminating it removes any residual mean from the other columns.
    """

    def incremental_qr(blocks: Iterable[np.ndarray]) -> np.ndarray:
        def update_factor(factor: np.ndarray, block: np.ndarray) -> np.ndarray:
            return np.linalg.qr(np.vstack([factor, block]), mode="r")

        return reduce(update_factor, blocks, np.zeros((output_dim + 1, output_dim + 1)))

    def deserialize_factors(factors: pa.Table) -> Iterator[np.ndarray]:
        for serialized in factors.sort_by("part")["factor"]:
            yield np.frombuffer(serialized.as_buffer()).reshape(
                output_dim + 1, output_dim + 1
            )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (transform(block) for _, block in _iter_blocks(batches, dimension))
        factor = incremental_qr(
            np.column_stack([np.ones(len(block)), block]) for block in blocks
        )
        yield pa.record_batch({"factor": [factor.tobytes()]})

    def merge_factors(key: tuple[pa.Scalar], factors: pa.Table) -> pa.Table:
        return pa.table(
            {
                "factor": [incremental_qr(deserialize_factors(factors)).tobytes()],
                "part": [key[0]],
            }
        )

    partition_factors = vectors.select("embedding").mapInArrow(
        reduce_partition, "factor binary"
    )
    partition_factors = partition_factors.withColumn(
        "part", F.spark_partition_id().cast("long")
    )
    partition_factors, (max_part_id,) = materialize_and_measure(
        partition_factors, F.max("part")
    )
    factors = partition_factors
    while (max_part_id or 0) >= FACTORS_PER_MERGE:
        group_key = F.expr(f"part DIV {FACTORS_PER_MERGE}")
        factors = factors.groupBy(group_key).applyInArrow(
            merge_factors, "factor binary, part long"
        )
        max_part_id //= FACTORS_PER_MERGE
    merged = incremental_qr(deserialize_factors(factors.toArrow()))
    release(partition_factors)
    return merged


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], dimension: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the valid rows in blocks of bounded size, each with its vectors as a matrix."""
    for batch in batches:
        batch = batch.filter(
            pc.equal(pc.list_value_length(batch["embedding"]), dimension)
        )
        for start in range(0, len(batch), _BLOCK_ROWS):
            rows = batch.slice(start, _BLOCK_ROWS)
            entries = rows["embedding"].flatten()
            shape = (len(rows), dimension)
            is_finite = (
                pc.is_finite(entries).fill_null(False).to_numpy(zero_copy_only=False)
            )
            is_valid = is_finite.reshape(shape).all(axis=1)
            yield rows.filter(is_valid), entries.fill_null(0).to_numpy().reshape(shape)[
                is_valid
            ]


def _map_blocks(
    vectors: DataFrame,
    dimension: int,
    compute_columns: Callable[[np.ndarray], Mapping[str, pa.Array]],
    output_ddl: str,
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in _iter_blocks(batches, dimension):
            yield pa.record_batch({"vec_id": rows["vec_id"], **compute_columns(block)})

    source = vectors.select("vec_id", "embedding")
    return source.mapInArrow(
        map_partition, StructType([source.schema[0], *StructType.fromDDL(output_ddl)])
    )


def _whiten_block(block: np.ndarray, model: WhiteningModel) -> dict[str, pa.Array]:
    offsets = np.arange(len(block) + 1) * len(model.spreads)
    return {"embedding": pa.ListArray.from_arrays(offsets, model.apply(block).ravel())}


def _compute_deviations(block: np.ndarray, model: WhiteningModel) -> pa.Array:
    # int64 arithmetic wraps on overflow, so use a floating-point estimate to detect it.
    exact = np.sum((model.count * block.astype(np.int64) - model.sums) ** 2, axis=1)
    estimate = np.sum((model.count * (block - model.mean)) ** 2, axis=1)
    return pa.array(exact, pa.int64(), mask=(estimate > 1.5 * 2**63) | (exact < 0))
