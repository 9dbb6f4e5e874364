"""Iterative estimators of material strength: sigma clipping and Weibull fitting."""

import math
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.analytics.specimens import MATERIAL_KEYS, STRENGTH_COLUMN, strengths
from gaugebook.distributed.fitting import MAX_ARRAY_VALUES, MAX, MIN, SUM, fit_groups
from gaugebook.frames import named_struct
from gaugebook.functions.numbers import clamp
from gaugebook.sources import lab


class SigmaClipping:
    """Iteratively drop values over `sigmas` standard deviations from the mean until convergence.

    Offsets from the mean are divided by a scale factor (`unit`) based on the magnitude of the
    bounds, so their squares neither overflow nor underflow, even for badly scaled values.
    """

    totals = {
        "kept": SUM,
        "offsets": SUM,
        "squares": SUM,
        "least": MIN,
        "greatest": MAX,
    }

    def __init__(self, sigmas: float) -> None:
        self._sigmas = sigmas

    def start(self, value: Column, weight: Column) -> Column:
        low, high = F.min(value), F.max(value)
        return named_struct(
            n=F.sum(weight),
            kept=F.sum(weight),
            rounds=F.expr("0L"),
            mean=clamp(F.sum(weight * value) / F.sum(weight), low, high),
            sd=F.lit(0.0),
            low=low,
            high=high,
            unit=_power_of_two_scale(low, high),
            done=F.lit(False),
        )

    def terms(self, state: Column, value: Column, weight: Column) -> dict[str, Column]:
        inlier = F.when(value.between(state["low"], state["high"]), value)
        scale = state["unit"]
        offset = F.coalesce(inlier / scale - state["mean"] / scale, F.lit(0.0))
        return {
            "kept": F.when(inlier.isNull(), 0.0).otherwise(weight),
            "offsets": weight * offset,
            "squares": weight * offset * offset,
            "least": inlier,
            "greatest": inlier,
        }

    def advance(self, state: Column, totals: Column) -> Column:
        n_inliers = totals["kept"]
        sum_squares = totals["squares"]
        scale = state["unit"]
        min_value = totals["least"]
        max_value = totals["greatest"]
        mean_offset = totals["offsets"] / n_inliers
        mean = clamp(state["mean"] + mean_offset * scale, min_value, max_value)
        centred_sum_squares = sum_squares - n_inliers * mean_offset * mean_offset
        is_constant = min_value == max_value
        sd = F.when(is_constant, 0.0).otherwise(
            F.sqrt(F.try_divide(centred_sum_squares, n_inliers - 1)) * scale
        )
        low = mean - self._sigmas * sd
        high = mean + self._sigmas * sd
        # If an extreme outlier skewed the previous mean or scale, the sum of squares loses too much
        # precision, so the pass is repeated with the updated values.
        is_precise = is_constant | (centred_sum_squares > sum_squares / 1_000 + 1e-200)
        should_clip = is_precise & ((min_value < low) | (max_value > high))
        return named_struct(
            n=state["n"],
            kept=n_inliers.cast("long"),
            rounds=state["rounds"] + should_clip.cast("long"),
            mean=mean,
            sd=sd,
            low=F.greatest(min_value, F.when(should_clip, low)),
            high=F.least(max_value, F.when(should_clip, high)),
            unit=_power_of_two_scale(min_value, max_value),
            done=is_precise & ~should_clip,
        )

    def most_passes(self, distinct_count: Column) -> Column:
        # Each clipping round removes at least one distinct value and needs at most two extra passes.
        return 3 * distinct_count


class WeibullFit:
    """Weibull maximum likelihood fit on log values, using a bracketed Newton method for the shape."""

    totals = {"logs": SUM, "powers": SUM, "tilted_logs": SUM, "tilted_squares": SUM}

    _TOLERANCE = 1e-11

    def start(self, value: Column, weight: Column) -> Column:
        return named_struct(
            n=F.sum(weight),
            shape=F.try_divide(F.lit(math.pi / math.sqrt(6)), F.stddev_pop(value)),
            scale=F.lit(0.0),
            top=F.max(value),
            low=F.lit(0.0),
            high=F.lit(math.inf),
            done=F.count("*") == 1,
        )

    def terms(self, state: Column, value: Column, weight: Column) -> dict[str, Column]:
        # Subtract the maximum so that the exponential cannot overflow.
        shifted_log = value - state["top"]
        power = weight * F.exp(state["shape"] * shifted_log)
        return {
            "logs": weight * shifted_log,
            "powers": power,
            "tilted_logs": power * shifted_log,
            "tilted_squares": power * shifted_log * shifted_log,
        }

    def advance(self, state: Column, totals: Column) -> Column:
        n = state["n"]
        shape = state["shape"]
        sum_powers = totals["powers"]
        weighted_mean = totals["tilted_logs"] / sum_powers
        # The score increases monotonically with the shape, and its root is the estimate.
        score = weighted_mean - totals["logs"] / n - 1 / shape
        derivative = (
            totals["tilted_squares"] / sum_powers - weighted_mean**2 + shape**-2
        )
        step = score / derivative
        low = F.when(score < 0, shape).otherwise(state["low"])
        high = F.when(score < 0, state["high"]).otherwise(shape)
        # Take the Newton step only if it stays in the nearer half of the bracket; otherwise bisect.
        half_width = (high - low) / 2
        return named_struct(
            n=n,
            shape=F.when(F.abs(step) < half_width, shape - step).otherwise(
                low + half_width
            ),
            scale=F.exp(state["top"] + F.log(sum_powers / n) / shape),
            top=state["top"],
            low=low,
            high=high,
            done=F.least(F.abs(step), half_width) <= self._TOLERANCE * shape,
        )

    def most_passes(self, distinct_count: Column) -> Column:
        # Several times the worst case for pure bisection; a typical fit takes about six passes.
        return F.lit(250)


def clip_strengths(
    results: DataFrame,
    sigmas: float = 3.0,
    min_rows: int = 5,
    array_values: int = MAX_ARRAY_VALUES,
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of strength per pellet and direction."""
    specimens = strengths(results, "pellet_id")
    return (
        fit_groups(
            specimens,
            MATERIAL_KEYS,
            F.col(STRENGTH_COLUMN),
            SigmaClipping(sigmas),
            array_values,
        )
        .where(F.col("n") >= min_rows)
        .select(*MATERIAL_KEYS, "n", "kept", "rounds", "mean", "sd")
    )


def sigma_clipped_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's strength statistics after iterative outlier removal."""
    return clip_strengths(lab.specimen_results(spark, data_dir))


def fit_weibull(
    results: DataFrame, min_rows: int = 10, array_values: int = MAX_ARRAY_VALUES
) -> DataFrame:
    """Fit a two-parameter Weibull distribution to strength per pellet and direction.

    Groups whose values are all equal are excluded. `b10_mpa` is the stress below which 10% of
    specimens fail.
    """
    specimens = strengths(results, "pellet_id").where(F.col(STRENGTH_COLUMN) > 0)
    return (
        fit_groups(
            specimens, MATERIAL_KEYS, F.log(STRENGTH_COLUMN), WeibullFit(), array_values
        )
        .where(f"n >= {min_rows} AND scale > 0")
        .selectExpr(
            *MATERIAL_KEYS,
            "n",
            "shape",
            "scale AS scale_mpa",
            "scale * pow(-ln(0.9D), 1 / shape) AS b10_mpa",
        )
    )


def weibull_strength_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted Weibull parameters of each material's strength."""
    return fit_weibull(lab.specimen_results(spark, data_dir))


def _power_of_two_scale(low: Column, high: Column) -> Column:
    """Return a power of two near the larger absolute bound, so scaling by it loses no precision."""
    magnitude = F.greatest(F.abs(low), F.abs(high), F.lit(sys.float_info.min))
    return F.pow(2, F.floor(F.log2(magnitude)) - 1)
