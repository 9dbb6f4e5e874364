"""Similarity search, clustering and PCA on film properties, log-transformed so units cancel."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.distributed.kmeans import kmeans
from gaugebook.distributed.moments import compute_moments
from gaugebook.distributed.neighbours import nearest_neighbours
from gaugebook.functions.aggregates import mean
from gaugebook.functions.numbers import all_positive
from gaugebook.schema import PROPERTY_COLUMNS
from gaugebook.sources import lab

# Stiffness, strength and elongation.
PROFILE_COLUMNS = ("youngs_modulus_mpa", "max_stress_mpa", "break_pct")

_LOADING_TYPE = pa.struct(
    {
        "component_no": pa.int64(),
        "column_name": pa.string(),
        "loading": pa.float64(),
        "variance_share": pa.float64(),
        "n": pa.int64(),
    }
)


def profile_extrusions(results: DataFrame, min_rows: int = 5) -> DataFrame:
    """Return `n` and the mean log of each profile column per extrusion, keeping column names."""
    return (
        results.where((F.col("extrusion_id") != "") & all_positive(*PROFILE_COLUMNS))
        .withColumns({name: F.log(name) for name in PROFILE_COLUMNS})
        .groupBy("extrusion_id")
        .agg(
            F.count("*").alias("n"),
            *(mean(name).alias(name) for name in PROFILE_COLUMNS)
        )
        .where(F.col("n") >= min_rows)
    )


def find_substitutes(results: DataFrame, k: int = 5) -> DataFrame:
    """Return the exact `k` nearest neighbours of each extrusion by profile."""
    return nearest_neighbours(
        profile_extrusions(results), "extrusion_id", PROFILE_COLUMNS, k
    )


def similar_extrusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five candidate substitutes for each extrusion."""
    return find_substitutes(lab.specimen_results(spark, data_dir))


def cluster_profiles(
    results: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster extrusion profiles with k-means, weighting each extrusion equally."""
    clustered = kmeans(
        profile_extrusions(results), "extrusion_id", PROFILE_COLUMNS, num_clusters, seed
    )
    return clustered.select("extrusion_id", "n", "cluster_no", "distance")


def cluster_extrusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group extrusions into five clusters with similar mechanical behaviour."""
    return cluster_profiles(lab.specimen_results(spark, data_dir))


def find_principal_components(results: DataFrame, num_components: int = 3) -> DataFrame:
    """Return the leading eigenvectors of the correlation matrix of the log properties.

    Each vector is signed so that its largest-magnitude entry is positive. Spark computes the
    covariances in one pass; only the 6 x 6 matrix is decomposed on the driver. The result is empty
    if any property is constant.
    """
    log_properties = results.where(all_positive(*PROPERTY_COLUMNS)).withColumns(
        {name: F.log(name) for name in PROPERTY_COLUMNS}
    )
    n, _, covariances = compute_moments(log_properties, PROPERTY_COLUMNS)
    stddevs = np.sqrt(np.diag(covariances))
    rows = []
    if stddevs.all():
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariances / np.outer(stddevs, stddevs)
        )
        for component_no in range(1, num_components + 1):
            vector, variance_share = eigenvectors[:, -component_no], eigenvalues[
                -component_no
            ] / len(PROPERTY_COLUMNS)
            loadings = vector * np.sign(vector[np.abs(vector).argmax()])
            rows += [
                (component_no, *entry, variance_share, n)
                for entry in zip(PROPERTY_COLUMNS, loadings)
            ]
    table = pa.Table.from_struct_array(pa.array(rows, _LOADING_TYPE))
    return results.sparkSession.createDataFrame(table)


def property_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three principal components of the six mechanical properties."""
    return find_principal_components(lab.specimen_results(spark, data_dir))
