"""Fit value = item effect + rater effect by least squares, with a ridge penalty on the raters.

Given the rater effects, each item's effect is just a mean. Substituting that leaves one equation
per rater:

    (n + penalty) * effect - sum over items of n_item_rater * mean effect in the item = residual

where `residual` sums the rater's deviations from the unadjusted item means. The system is solved on
Spark with a matrix-free preconditioned conjugate gradient method, using one pass per iteration.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.distributed.joins import Salting
from gaugebook.folders import materialize, materialize_and_measure, release

MAX_ITERATIONS = 500

# Convergence tolerance on the residual norm, relative to its initial value.
_TOLERANCE = 1e-11


def fit_rater_effects(
    df: DataFrame,
    item_cols: Sequence[str],
    rater_col: str,
    value: Column,
    penalty: float,
    max_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return one row per rater, with its row count `n` and its fitted `effect`.

    Raises RuntimeError if the effects do not converge within `max_steps` iterations.
    """
    item_rater_totals = materialize(
        df.groupBy(*item_cols, F.col(rater_col).alias("rater")).agg(
            F.count("*").alias("n"), F.sum(value).alias("total")
        )
    )
    item_salting = Salting.measure(item_rater_totals, item_cols)
    rater_salting = Salting.measure(item_rater_totals, ["rater"])
    diagonal = F.col("n") + penalty
    residual = F.col("residual")
    direction = F.col("_direction")
    product = F.col("product")

    def add_matrix_vector_product(state: DataFrame) -> DataFrame:
        """Add `product`, the system matrix multiplied by the search direction."""
        item_shifts = (
            rater_salting.join(item_rater_totals, state.select("rater", direction))
            .groupBy(*item_cols)
            .agg(F.expr("sum(n * _direction) / sum(n)").alias("shift"))
        )
        coupling_terms = (
            item_salting.join(item_rater_totals, item_shifts)
            .groupBy("rater")
            .agg(F.expr("sum(n * shift) AS pull"))
        )
        joined = state.join(coupling_terms, "rater")
        return joined.withColumn("product", diagonal * direction - F.col("pull")).drop(
            "pull"
        )

    item_means = item_rater_totals.groupBy(*item_cols).agg(
        F.expr("sum(total) / sum(n)").alias("item_mean")
    )
    state = (
        item_salting.join(item_rater_totals, item_means)
        .groupBy("rater")
        .agg(
            F.sum("n").alias("n"),
            F.expr("sum(total - n * item_mean)").alias("residual"),
        )
        .withColumns({"effect": F.lit(0.0), "_direction": residual / diagonal})
    )
    # The error after a step is quadratic in the step size, with these coefficients.
    error_terms = [residual * residual, -2 * residual * product, product * product]
    aggregates = [
        F.sum(direction * product),
        *(F.sum(term / diagonal) for term in error_terms),
    ]
    materialized_state = state = materialize(state)
    initial_error = None
    for _ in range(max_steps):
        state, (curvature, error, linear_coef, quadratic_coef) = (
            materialize_and_measure(add_matrix_vector_product(state), *aggregates)
        )
        release(materialized_state)
        materialized_state = state
        initial_error = initial_error or error
        if not error or error <= initial_error * _TOLERANCE**2:
            return state.select(F.col("rater").alias(rater_col), "n", "effect")
        step_size = error / curvature
        error_ratio = 1 + step_size * (linear_coef + step_size * quadratic_coef) / error
        state = state.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * product,
            }
        ).withColumn("_direction", residual / diagonal + error_ratio * direction)
    raise RuntimeError(f"the effects did not converge in {max_steps} steps")
