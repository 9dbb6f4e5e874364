"""Impute values that are missing from reports.

Both models are linear and are fitted from moments, so training takes one pass instead of dozens. A
hash-based split assigns a quarter of the labelled rows the role `test` and excludes them from
training, so the predictions can be evaluated directly from the output.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.analytics.profiles import PROFILE_COLUMNS
from gaugebook.analytics.specimens import STRENGTH_COLUMN, direction
from gaugebook.distributed.joins import salted_join
from gaugebook.distributed.moments import (
    LinearFit,
    Moments,
    regress_last_column,
    compute_moments,
)
from gaugebook.distributed.sketches import coalesce_for_sketching
from gaugebook.folders import materialize
from gaugebook.functions.numbers import all_positive, clamp, positive
from gaugebook.sources import lab

_SPECIMEN_KEYS = ("source_file", "processed_at", "sample")

# Fraction of its bounding rectangle that a stress-strain curve fills, used without training data.
_DEFAULT_SHAPE_FACTOR = 0.7

# Clamping the exponent to this magnitude keeps exp() finite and positive.
_LOG_BOUND = 700.0

# A larger specimen-to-film log ratio indicates grip slippage or a typo rather than direction.
_PRIOR_DIRECTION_CONTRAST = 0.5


def predict_toughness(results: DataFrame) -> DataFrame:
    """Return `role` and `predicted_mpa` for each specimen with positive strength and elongation.

    Toughness is the area under the stress-strain curve: strength times strain times a shape
    factor. The log shape factor is regressed on the other measurements. The train/test split is
    grouped by extrusion.
    """
    log_strength = F.log(STRENGTH_COLUMN)
    log_strain = F.log("break_pct") - math.log(100)
    log_bounding_area = log_strength + log_strain
    log_ratios = {
        "yield_share": F.log(positive("offset_yield_mpa")) - log_strength,
        "elastic_share": log_strength
        - log_strain
        - F.log(positive("youngs_modulus_mpa")),
    }
    features = {"log_strength": log_strength, "log_strain": log_strain}
    for name, log_ratio in log_ratios.items():
        features[name] = F.least(F.exp(log_ratio), F.lit(1.0))
        features[f"{name}_unusable"] = F.when(log_ratio < 0, 0.0).otherwise(1.0)

    specimens = results.where(all_positive(STRENGTH_COLUMN, "break_pct")).withColumns(
        {
            "role": _role(
                positive("toughness_mpa"), "extrusion_id", unlabelled="impute"
            ),
            "label": F.log("toughness_mpa") - log_bounding_area,
            **features,
        }
    )
    train = specimens.where("role = 'train'")
    log_shape_factor = F.lit(math.log(_DEFAULT_SHAPE_FACTOR))
    (quartiles,) = (
        coalesce_for_sketching(train)
        .agg(F.percentile_approx("label", [0.25, 0.75], 500))
        .first()
    )
    if quartiles:
        # Wrongly scaled measurements lie far outside the 3 * IQR fences and would bias the fit.
        margin = 3 * (quartiles[1] - quartiles[0])
        low = quartiles[0] - margin
        high = quartiles[1] + margin
        moments = compute_moments(
            train.where(F.col("label").between(low, high)), [*features, "label"]
        )
        log_shape_factor = clamp(
            _linear_prediction(regress_last_column(moments), [*features]), low, high
        )

    predicted = F.exp(
        clamp(log_bounding_area + log_shape_factor, -_LOG_BOUND, _LOG_BOUND)
    )
    return specimens.select(
        *_SPECIMEN_KEYS, "toughness_mpa", "role", predicted.alias("predicted_mpa")
    )


def impute_toughness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each specimen's toughness from its other measurements."""
    return predict_toughness(lab.specimen_results(spark, data_dir))


def predict_direction(results: DataFrame) -> DataFrame:
    """Return `role` and `md_probability` for each specimen with stiffness, strength and elongation.

    Materials differ far more than directions do, so features are centred on their film's mean
    before linear discriminant analysis (LDA). Humidity is a feature because it softens the film.
    Films are keyed by both ids so that one mistyped id does not mix two materials. The train/test
    split is grouped by report.
    """
    film_keys = ["extrusion_id", "pellet_id"]
    humidity = F.col("relative_humidity_pct")
    features = {
        name: F.log(positive(name)) for name in (*PROFILE_COLUMNS, "offset_yield_mpa")
    }
    features["humidity"] = F.when(humidity.between(0, 100), humidity / 100)
    specimens = results.where(all_positive(*PROFILE_COLUMNS)).select(
        *_SPECIMEN_KEYS,
        *film_keys,
        direction().alias("direction"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    film_means = materialize(
        specimens.groupBy(*film_keys).agg(
            *(F.avg(name).alias(f"mean_{name}") for name in features)
        )
    )

    def centre_and_clamp(name: str) -> Column:
        difference = F.expr(f"coalesce({name} - mean_{name}, 0)")
        return clamp(difference, -_PRIOR_DIRECTION_CONTRAST, _PRIOR_DIRECTION_CONTRAST)

    examples = salted_join(specimens, film_means, film_keys).withColumns(
        {
            "role": _role(F.col("direction"), "source_file", unlabelled="fill"),
            "label": F.expr("double(direction = 'MD')"),
            **{name: centre_and_clamp(name) for name in features},
        }
    )
    moments = compute_moments(examples.where("role = 'train'"), [*features, "label"])
    probability = _lda_probability(moments, [*features]).alias("md_probability")
    return examples.select(*_SPECIMEN_KEYS, "direction", "role", probability)


def predict_test_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each specimen was cut in the machine direction (MD)."""
    return predict_direction(lab.specimen_results(spark, data_dir))


def _role(label: Column, split_key: str, unlabelled: str) -> Column:
    is_test = F.sha2(split_key, 256) < "4"
    return F.when(label.isNull(), unlabelled).when(is_test, "test").otherwise("train")


def _linear_prediction(fit: LinearFit, features: list[str]) -> Column:
    terms = (weight * F.col(name) for weight, name in zip(fit.weights, features))
    return sum(terms, F.lit(fit.intercept))


def _lda_probability(moments: Moments, features: list[str]) -> Column:
    """Return the probability of label 1, assuming Gaussian classes with a shared covariance.

    The log odds are a rescaled least-squares fit of the label (Haggstrom, "Logistic Regression and
    Discriminant Analysis by Ordinary Least Squares", 1983).
    """
    prior = float(moments.means[-1])
    if prior in (0, 1):
        return F.lit((prior * moments.n + 1) / (moments.n + 2))
    fit = regress_last_column(moments)
    offset = math.log(prior / (1 - prior)) + (1 / prior - 1 / (1 - prior)) / 2
    log_odds = (_linear_prediction(fit, features) - 0.5) / max(
        fit.residual_variance, 1e-9
    ) + offset
    return 1 / (1 + F.exp(-log_odds))
