"""Descriptive statistics. All support partial aggregation, so skewed materials add no extra cost."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.analytics.specimens import (
    FILM_KEYS,
    MATERIAL_KEYS,
    STRENGTH_COLUMN,
    filter_with_direction,
    strengths,
)
from gaugebook.distributed.joins import salted_join
from gaugebook.folders import materialize
from gaugebook.frames import aggregate_columns
from gaugebook.functions.aggregates import all_equal, mean, summary, total, variance
from gaugebook.functions.numbers import all_positive, finite, positive
from gaugebook.schema import MEASUREMENT_COLUMNS, PROPERTY_COLUMNS
from gaugebook.sources import lab

_ROLLUP_MEANS = {
    "mean_modulus": "youngs_modulus_mpa",
    "mean_strength": "max_stress_mpa",
    "mean_break": "break_pct",
    "mean_toughness": "toughness_mpa",
}


def summarise_films(
    results: DataFrame,
    columns: Sequence[str] = MEASUREMENT_COLUMNS,
    clean_column: Callable[[str], Column] = finite,
) -> DataFrame:
    """Compute the footer statistics across all reports, per extrusion, direction and measurement."""
    cleaned = filter_with_direction(results, "extrusion_id").withColumns(
        {name: clean_column(name) for name in columns}
    )
    return aggregate_columns(cleaned, FILM_KEYS, columns, summary).where("n > 0")


def extrusion_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, SD, min and max of every measurement per extrusion and direction."""
    return summarise_films(lab.specimen_results(spark, data_dir))


def roll_up_properties(results: DataFrame) -> DataFrame:
    """Aggregate counts and mean properties at extrusion, pellet and grand total grain."""
    value_columns = _ROLLUP_MEANS.values()
    per_report = results.groupBy("pellet_id", "extrusion_id", "source_file").agg(
        F.count("*").alias("specimens"),
        *(F.sum(finite(name)).alias(f"sum_{name}") for name in value_columns),
        *(F.count(finite(name)).alias(f"n_{name}") for name in value_columns),
    )
    # A rollup of empty input has no grand total, so add a zero-count row and filter it out later.
    placeholder = results.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS specimens"
    )
    grain_sql = "CASE grouping_id() WHEN 0 THEN 'extrusion' WHEN 1 THEN 'pellet' ELSE 'total' END"
    return (
        per_report.unionByName(placeholder, allowMissingColumns=True)
        .rollup("pellet_id", "extrusion_id")
        .agg(
            F.expr(grain_sql).alias("grain"),
            total("specimens").alias("specimens"),
            F.count_distinct("source_file").alias("reports"),
            *(
                F.try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(alias)
                for alias, name in _ROLLUP_MEANS.items()
            ),
        )
        .where("specimens > 0 OR grain = 'total'")
        .select(
            "grain", "pellet_id", "extrusion_id", "specimens", "reports", *_ROLLUP_MEANS
        )
    )


def pellet_property_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test counts and mean properties per extrusion, per pellet and overall."""
    return roll_up_properties(lab.specimen_results(spark, data_dir))


def compare_directions(results: DataFrame, min_values: int = 3) -> DataFrame:
    """Compare each extrusion's properties in the machine (MD) and transverse (TD) directions.

    Only finite, positive values are used. `differs` is true if the two means are more than two
    standard errors apart.
    """
    pivot_exprs = [
        F.expr(f"max({stat}) FILTER (WHERE direction = '{direction}')").alias(
            f"{direction.lower()}_{stat}"
        )
        for stat in ("n", "mean")
        for direction in ("MD", "TD")
    ]
    return (
        summarise_films(results, PROPERTY_COLUMNS, positive)
        .where(F.col("n") >= min_values)
        .groupBy("extrusion_id", "column_name")
        .agg(*pivot_exprs, F.expr("sqrt(sum(sd * sd / n))").alias("std_error"))
        .dropna(subset=["md_n", "td_n"])
        .selectExpr(
            "extrusion_id",
            "column_name",
            "md_n",
            "td_n",
            "md_mean",
            "td_mean",
            "md_mean / td_mean AS ratio",
            "std_error",
            "std_error > 0 AND abs(md_mean - td_mean) > 2 * std_error AS differs",
        )
    )


def direction_anisotropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machine versus transverse direction comparison for each extrusion."""
    return compare_directions(lab.specimen_results(spark, data_dir))


def regress_on_humidity(results: DataFrame, min_rows: int = 10) -> DataFrame:
    """Fit a least-squares regression of Young's modulus on humidity per pellet and direction."""
    modulus = "youngs_modulus_mpa"
    humidity = "relative_humidity_pct"
    covariance = F.when(~all_equal(modulus), F.covar_pop(modulus, humidity))
    slope = F.coalesce(F.try_divide(covariance, F.var_pop(humidity)), F.lit(0.0))
    stddev_product = F.stddev_pop(modulus) * F.stddev_pop(humidity)
    return (
        filter_with_direction(results, "pellet_id")
        .where(all_positive(modulus) & F.col(humidity).between(0, 100))
        .groupBy(*MATERIAL_KEYS)
        .agg(
            F.count("*").alias("n"),
            slope.alias("slope"),
            (mean(modulus) + slope * (50 - F.avg(humidity))).alias("modulus_at_50"),
            F.try_divide(covariance, stddev_product).alias("correlation"),
            all_equal(humidity).alias("one_humidity"),
        )
        .where(f"n >= {min_rows} AND NOT one_humidity")
        .drop("one_humidity")
    )


def humidity_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's modulus sensitivity to humidity and its modulus at 50% humidity."""
    return regress_on_humidity(lab.specimen_results(spark, data_dir))


def compute_strength_anova(results: DataFrame) -> DataFrame:
    """Compute a one-way ANOVA of strength across the extrusions of each pellet and direction."""
    extrusion_stats = materialize(
        strengths(results, "pellet_id", "extrusion_id")
        .groupBy(*MATERIAL_KEYS, "extrusion_id")
        .agg(
            F.count("*").alias("n"),
            mean(STRENGTH_COLUMN).alias("mean"),
            ((F.count("*") - 1) * variance(STRENGTH_COLUMN)).alias("squares"),
        )
    )
    # Subtract the overall mean before squaring to avoid catastrophic cancellation.
    overall_means = extrusion_stats.groupBy(*MATERIAL_KEYS).agg(
        F.when(all_equal("mean"), F.min("mean"))
        .otherwise(F.expr("sum(n * mean) / sum(n)"))
        .alias("overall_mean")
    )
    return (
        salted_join(extrusion_stats, overall_means, MATERIAL_KEYS)
        .groupBy(*MATERIAL_KEYS)
        .agg(
            F.count("*").alias("extrusions"),
            F.sum("n").alias("n"),
            F.expr("try_divide(sum(squares), sum(n) - count(*))").alias("ms_within"),
            F.expr(
                "try_divide(sum(n * pow(mean - overall_mean, 2)), count(*) - 1) AS ms_between"
            ),
        )
        .where("extrusions >= 2 AND n > extrusions")
        .withColumn("f_ratio", F.try_divide("ms_between", "ms_within"))
    )


def extrusion_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's strength variance within and between extrusions."""
    return compute_strength_anova(lab.specimen_results(spark, data_dir))
