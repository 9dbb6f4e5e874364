"""Compute the means and covariances of a few columns in a single Spark aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Moments(NamedTuple):
    """Sufficient statistics for linear models: row count, means and covariance matrix."""

    n: int
    means: np.ndarray
    covariances: np.ndarray


class LinearFit(NamedTuple):
    """The coefficients and mean squared residual of a least-squares fit."""

    intercept: float
    weights: list[float]
    residual_variance: float


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of non-null columns. A constant column has covariances of exactly 0."""
    num_cols = len(columns)
    cross_products = np.zeros((num_cols, num_cols))
    # Shift by the first row for numerical stability, so the sums scale with the spread of the data.
    if (origin := df.select(*columns).first()) is None:
        return Moments(0, np.zeros(num_cols), cross_products)
    column_pairs = combinations_with_replacement(columns, 2)
    n, sums, cross_products[np.triu_indices(num_cols)] = (
        df.select(*((F.col(name) - origin[name]).alias(name) for name in columns))
        .agg(
            F.count("*"),
            F.array(*map(F.sum, columns)),
            F.array(
                *(F.expr(f"sum({first} * {second})") for first, second in column_pairs)
            ),
        )
        .first()
    )
    shifted_means = np.array(sums) / n
    covariances = (cross_products + np.triu(cross_products, 1).T) / n - np.outer(
        shifted_means, shifted_means
    )
    return Moments(n, shifted_means + tuple(origin), covariances)


def regress_last_column(moments: Moments) -> LinearFit:
    """Regress the last column on the others, tolerating constant or collinear predictors."""
    _, means, covariances = moments
    weights = np.linalg.lstsq(covariances[:-1, :-1], covariances[:-1, -1], rcond=1e-9)[
        0
    ]
    return LinearFit(
        float(means[-1] - weights @ means[:-1]),
        weights.tolist(),
        float(covariances[-1, -1] - weights @ covariances[:-1, -1]),
    )
