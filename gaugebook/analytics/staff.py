"""Analyses of test rig operators, identified by their initials, ignoring case and whitespace."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.analytics.specimens import FILM_KEYS, STRENGTH_COLUMN, strengths
from gaugebook.distributed.effects import fit_rater_effects
from gaugebook.distributed.sessions import group_by_session
from gaugebook.functions.clock import rig_micros
from gaugebook.functions.text import normalise_code
from gaugebook.sources import lab


def find_work_sessions(
    results: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionise each operator's tests, starting a new session after a pause longer than `gap`."""
    test_events = (
        _with_operator_initials(results)
        .where("timestamp_start IS NOT NULL")
        .selectExpr(
            "initials", "timestamp_start", "nullif(extrusion_id, '') AS extrusion_id"
        )
    )
    return (
        group_by_session(test_events, ["initials"], rig_micros("timestamp_start"), gap)
        .agg(
            F.min("timestamp_start").alias("session_start"),
            F.max("timestamp_start").alias("session_end"),
            F.count_distinct("timestamp_start").alias("pulls"),
            F.count_distinct("extrusion_id").alias("extrusions"),
        )
        .drop("session")
    )


def operator_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's work sessions, for measuring lab throughput."""
    return find_work_sessions(lab.specimen_results(spark, data_dir))


def estimate_operator_bias(results: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Estimate each operator's strength bias as a `factor` relative to others on the same film.

    `penalty` shrinks the factor towards 1, equivalent to adding that many unbiased specimens.
    """
    specimens = strengths(_with_operator_initials(results), "extrusion_id").where(
        F.col(STRENGTH_COLUMN) > 0
    )
    effects = fit_rater_effects(
        specimens, FILM_KEYS, "initials", F.log(STRENGTH_COLUMN), penalty
    )
    return effects.select("initials", "n", F.exp("effect").alias("factor"))


def operator_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the systematic bias in each operator's strength readings."""
    return estimate_operator_bias(lab.specimen_results(spark, data_dir))


def _with_operator_initials(results: DataFrame) -> DataFrame:
    return results.withColumn("initials", normalise_code("user_initials")).where(
        "initials != ''"
    )
