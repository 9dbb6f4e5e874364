"""Trace each load to the ingestion run that produced it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.distributed.running import as_of_join
from gaugebook.folders import materialize
from gaugebook.schema import LOAD_KEY
from gaugebook.sources import lab

_LOG_COLUMNS = ("log_id", "run_id", "entry_point", "kind", "moved_to")


def trace_loads(results: DataFrame, log: DataFrame) -> DataFrame:
    """Join each load to the first outcome logged for its file between that load and the next.

    Failures are included because a file move can fail after the rows are written. `doubtful_dates`
    counts the tests whose day and month may have been swapped, and is zero for event handler loads.
    """
    day = F.day("timestamp_start")
    month = F.month("timestamp_start")
    is_ambiguous_date = (day <= 12) & (day != month)
    loads = materialize(
        results.groupBy(*LOAD_KEY).agg(
            F.count("*").alias("specimens"),
            F.count_if(is_ambiguous_date).alias("swappable"),
        )
    )
    outcomes = log.where("kind IN ('processed', 'failed')")
    outcomes = outcomes.select("source_file", "logged_at", *_LOG_COLUMNS)
    first_outcomes = (
        as_of_join(outcomes, "logged_at", loads, "processed_at", keys=["source_file"])
        .groupBy(*LOAD_KEY)
        .agg(F.min(F.struct("logged_at", *_LOG_COLUMNS)).alias("record"))
    )
    return loads.join(first_outcomes, list(LOAD_KEY), "left").selectExpr(
        *LOAD_KEY,
        "specimens",
        *(f"record.{name}" for name in _LOG_COLUMNS),
        "if(record.entry_point = 'event', 0, swappable) AS doubtful_dates",
    )


def trace_loads_to_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's ingestion run and the number of test dates a backfill may have swapped."""
    return trace_loads(
        lab.specimen_results(spark, data_dir), lab.ingest_log(spark, data_dir)
    )
