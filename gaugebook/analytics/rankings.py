"""Rankings of materials and films, based on medians so one mistyped value cannot decide a rank."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugebook.analytics.specimens import STRENGTH_COLUMN, filter_with_direction
from gaugebook.distributed.quantiles import Percentile, exact_percentiles
from gaugebook.distributed.running import with_running_aggregate
from gaugebook.functions.clock import rig_month
from gaugebook.functions.numbers import all_finite
from gaugebook.sources import lab


def rank_by_toughness(
    results: DataFrame, top_n: int = 10, min_rows: int = 5
) -> DataFrame:
    """Return the `top_n` pellets by lower-median toughness for each test month."""
    specimens = results.where(
        all_finite("toughness_mpa")
        & F.expr("pellet_id != '' AND timestamp_start IS NOT NULL")
    ).withColumn("test_month", rig_month("timestamp_start"))
    # Spark applies the top-N limit within each task before it shuffles by month.
    rank = F.row_number().over(
        Window.partitionBy("test_month").orderBy(
            F.desc("median_toughness"), "pellet_id"
        )
    )
    median = {"median_toughness": Percentile("toughness_mpa", 50)}
    return (
        exact_percentiles(specimens, ["test_month", "pellet_id"], median)
        .where(F.col("n") >= min_rows)
        .withColumn("place", rank)
        .where(F.col("place") <= top_n)
        .selectExpr(
            "test_month", "bigint(place) AS place", "pellet_id", "n", "median_toughness"
        )
    )


def toughest_pellets_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten toughest materials tested in each month."""
    return rank_by_toughness(lab.specimen_results(spark, data_dir))


def find_pareto_optimal_films(results: DataFrame, min_rows: int = 5) -> DataFrame:
    """Return the Pareto frontier of lower-median strength and elongation for each direction."""
    specimens = filter_with_direction(results, "extrusion_id").where(
        all_finite(STRENGTH_COLUMN, "break_pct")
    )
    medians = {
        "strength": Percentile(STRENGTH_COLUMN, 50),
        "elongation": Percentile("break_pct", 50),
    }
    films = exact_percentiles(specimens, ["direction", "extrusion_id"], medians)
    candidates = films.where(F.col("n") >= min_rows)
    # In descending order of strength, a film is dominated if and only if an earlier one has greater
    # elongation, or equal elongation and greater strength.
    dominance_key = F.struct("elongation", "strength")
    order = [F.desc("strength"), F.desc("elongation"), "extrusion_id"]
    return (
        with_running_aggregate(
            candidates, "best", F.max, dominance_key, keys=["direction"], order=order
        )
        .where(F.col("best").isNull() | (F.col("best") <= dominance_key))
        .drop("best")
    )


def strength_elongation_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extrusions that are Pareto-optimal in strength and elongation."""
    return find_pareto_optimal_films(lab.specimen_results(spark, data_dir))
