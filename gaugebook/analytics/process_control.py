"""Statistical process control for strength: outliers, daily control charts and CUSUM drift."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gaugebook.analytics.specimens import (
    FILM_KEYS,
    MATERIAL_KEYS,
    STRENGTH_COLUMN,
    strengths,
)
from gaugebook.distributed.quantiles import with_medians
from gaugebook.functions.aggregates import mean, variance
from gaugebook.sources import lab

# The median absolute deviation of a normal distribution, in standard deviations.
_NORMAL_MAD = 0.6745


def score_outliers(
    results: DataFrame, threshold: float = 3.5, min_rows: int = 5
) -> DataFrame:
    """Return specimens whose absolute modified z-score exceeds `threshold`.

    Scores are computed within each extrusion and direction.
    """
    specimens = strengths(results, "extrusion_id").select(
        "source_file", "processed_at", "sample", *FILM_KEYS, STRENGTH_COLUMN
    )
    deviation = F.col(STRENGTH_COLUMN) - F.col("group_median")
    z_score = F.try_divide(_NORMAL_MAD * deviation, F.col("mad"))
    return (
        with_medians(
            specimens,
            FILM_KEYS,
            {"group_median": F.col(STRENGTH_COLUMN), "mad": F.abs(deviation)},
        )
        .where(F.col("n") >= min_rows)
        .select(*specimens.columns, "group_median", z_score.alias("score"))
        .where(F.abs("score") > threshold)
    )


def specimen_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strength outliers within each film, such as specimens that slipped in the grips."""
    return score_outliers(lab.specimen_results(spark, data_dir))


def chart_daily_strength(
    results: DataFrame, lookback_days: int = 90, min_baseline_rows: int = 10
) -> DataFrame:
    """Check each material's daily mean strength against three-sigma control limits.

    The limits are computed from the preceding `lookback_days`, excluding the current day.
    """
    baseline_window = (
        Window.partitionBy(*MATERIAL_KEYS)
        .orderBy(F.unix_date("test_date"))
        .rangeBetween(-lookback_days, -1)
    )
    has_baseline = F.col("baseline_n") >= min_baseline_rows
    sum_of_squares = F.expr(
        "aggregate(baseline, 0D, "
        "(total, day) -> total + day.squares + day.n * pow(day.mean - baseline_mean, 2))"
    )
    mean_shift = F.expr("mean - baseline_mean")
    control_limit = F.expr("3 * baseline_sd / sqrt(n)")
    status = (
        F.when(~has_baseline, "no_baseline")
        .when(mean_shift < -control_limit, "low")
        .when(mean_shift > control_limit, "high")
        .otherwise("ok")
    )
    return (
        _aggregate_daily_strength(results)
        .withColumns(
            {
                "baseline": F.collect_list(F.struct("n", "mean", "squares")).over(
                    baseline_window
                ),
                "baseline_n": F.coalesce(F.sum("n").over(baseline_window), F.lit(0)),
                "baseline_mean": _weighted_daily_mean(baseline_window),
            }
        )
        .withColumn("baseline_mean", F.when(has_baseline, F.col("baseline_mean")))
        .withColumn(
            "baseline_sd",
            F.when(has_baseline, F.sqrt(sum_of_squares / F.expr("baseline_n - 1"))),
        )
        .withColumn("verdict", status)
        .drop("squares", "baseline")
    )


def strength_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each material's daily mean strength against limits from its previous 90 days."""
    return chart_daily_strength(lab.specimen_results(spark, data_dir))


def compute_strength_cusum(
    results: DataFrame, allowance: float = 0.5, alarm_threshold: float = 4.0
) -> DataFrame:
    """Compute a one-sided CUSUM of each material's daily strength shortfall.

    The sum resets after each alarm. `allowance` and `alarm_threshold` are in units of the
    material's overall standard deviation.
    """

    # The reset makes each sum depend on the previous one, which a window function cannot express.
    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cusum = 0.0
        for batch in batches:
            cusum_values = []
            for day_no, shortfall in zip(
                batch["day_no"].tolist(), batch["shortfall"].tolist()
            ):
                previous_cusum = (
                    0.0 if day_no == 1 or cusum > alarm_threshold else cusum
                )
                cusum = max(0.0, previous_cusum + shortfall - allowance)
                cusum_values.append(cusum)
            yield batch.append_column("cusum", pa.array(cusum_values, pa.float64()))

    material_window = Window.partitionBy(*MATERIAL_KEYS)
    sum_of_squares = F.sum(F.expr("squares + n * pow(mean - overall_mean, 2)")).over(
        material_window
    )
    daily_shortfalls = (
        _aggregate_daily_strength(results)
        .withColumns(
            {
                "rows": F.sum("n").over(material_window),
                "overall_mean": _weighted_daily_mean(material_window),
            }
        )
        .withColumn("overall_squares", sum_of_squares)
        .where("rows >= 10 AND overall_squares > 0")
        .select(
            *MATERIAL_KEYS,
            "test_date",
            "mean",
            F.expr(
                "(overall_mean - mean) / sqrt(overall_squares / (rows - 1)) AS shortfall"
            ),
            F.row_number().over(material_window.orderBy("test_date")).alias("day_no"),
        )
        .sortWithinPartitions(*MATERIAL_KEYS, "test_date")
    )
    return (
        daily_shortfalls.mapInArrow(
            accumulate,
            StructType([*daily_shortfalls.schema, StructField("cusum", DoubleType())]),
        )
        .withColumn("alarm", F.col("cusum") > alarm_threshold)
        .drop("shortfall", "day_no")
    )


def strength_drift_cusum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained downward drift in each material's strength."""
    return compute_strength_cusum(lab.specimen_results(spark, data_dir))


def _aggregate_daily_strength(results: DataFrame) -> DataFrame:
    """Aggregate to one row per material and day, which bounds window size even for hot keys."""
    return (
        strengths(results, "pellet_id")
        .where("timestamp_start IS NOT NULL")
        .groupBy(
            *MATERIAL_KEYS, F.col("timestamp_start").cast("date").alias("test_date")
        )
        .agg(
            F.count("*").alias("n"),
            mean(STRENGTH_COLUMN).alias("mean"),
            F.coalesce(
                (F.count("*") - 1) * variance(STRENGTH_COLUMN), F.lit(0.0)
            ).alias("squares"),
        )
    )


def _weighted_daily_mean(window: WindowSpec) -> Column:
    min_mean = F.min("mean").over(window)
    max_mean = F.max("mean").over(window)
    weighted_mean = F.sum(F.expr("n * mean")).over(window) / F.sum("n").over(window)
    return F.when(min_mean == max_mean, min_mean).otherwise(weighted_mean)
