"""Ingestion health metrics derived from the ingest log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugebook.distributed.joins import Salting
from gaugebook.distributed.running import with_running_aggregate
from gaugebook.functions.clock import utc_date
from gaugebook.sources import lab

_INSERTED_ROWS_SQL = "coalesce(sum(rows_inserted) FILTER (WHERE kind = 'processed'), 0)"


def deduplicate_log(log: DataFrame, *columns: str) -> DataFrame:
    """Select distinct `log_id` and `columns`, since the log contains some duplicate records."""
    return log.select("log_id", *columns).distinct()


def summarise_days(log: DataFrame) -> DataFrame:
    """Compute outcome counts and failure rates per UTC day and entry point."""
    kinds = ("processed", "failed", "skipped")
    outcomes = (
        log.where(F.col("kind").isin(*kinds))
        .withColumn("log_date", utc_date("logged_at"))
        .withColumn("unmoved", F.expr("kind = 'failed' AND moved_to IS NULL"))
    )
    # The window runs after aggregation, so each partition has only one row per day.
    window_7d = (
        Window.partitionBy("entry_point")
        .orderBy(F.unix_date("log_date"))
        .rangeBetween(-6, 0)
    )
    failed = F.col("failed")
    attempted = F.expr("processed + failed")
    return (
        deduplicate_log(
            outcomes, "log_date", "entry_point", "kind", "unmoved", "rows_inserted"
        )
        .groupBy("log_date", "entry_point")
        .agg(
            *(F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds),
            F.count_if("unmoved").alias("unmoved"),
            F.expr(_INSERTED_ROWS_SQL).alias("inserted_rows"),
        )
        .withColumn("failure_rate", F.try_divide(failed, attempted))
        .withColumn(
            "failure_rate_7d",
            F.try_divide(
                F.sum(failed).over(window_7d), F.sum(attempted).over(window_7d)
            ),
        )
    )


def ingest_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ingestion volume and failure rate for each entry point."""
    return summarise_days(lab.ingest_log(spark, data_dir))


def summarise_backfills(log: DataFrame) -> DataFrame:
    """Return each backfill run's time range and totals, and whether it logged completion."""
    backfills = log.where("entry_point = 'backfill'")
    return (
        deduplicate_log(backfills, "run_id", "logged_at", "kind", "rows_inserted")
        .groupBy("run_id")
        .agg(
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
            F.expr("count_if(kind = 'processed')").alias("processed_files"),
            F.expr("count_if(kind = 'failed')").alias("failed_files"),
            F.expr(_INSERTED_ROWS_SQL).alias("inserted_rows"),
            F.expr("any(kind = 'finished')").alias("finished"),
        )
    )


def backfill_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals and completion status of every past backfill run."""
    return summarise_backfills(lab.ingest_log(spark, data_dir))


def find_failure_streaks(log: DataFrame, min_length: int = 3) -> DataFrame:
    """Find streaks of at least `min_length` consecutive failures, across runs and entry points."""
    outcomes = deduplicate_log(
        log.where("kind IN ('processed', 'failed')"), "logged_at", "kind", "source_file"
    )
    # Gaps and islands: failures belong to the same streak if they share the same next success.
    success_key = F.expr("if(kind = 'processed', struct(logged_at, log_id), NULL)")
    latest_first = [F.desc("logged_at"), F.desc("log_id")]
    return (
        with_running_aggregate(
            outcomes, "recovery", F.min, success_key, order=latest_first
        )
        .where("kind = 'failed'")
        .groupBy("recovery")
        .agg(
            F.expr("min(struct(logged_at, log_id)).log_id").alias("first_log_id"),
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
            F.count("*").alias("failures"),
            F.count_distinct("source_file").alias("files"),
        )
        .where(F.col("failures") >= min_length)
        .withColumn("recovered_at", F.col("recovery.logged_at"))
        .drop("recovery")
    )


def ingest_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages, in which consecutive files failed and valid reports were quarantined."""
    return find_failure_streaks(lab.ingest_log(spark, data_dir))


def group_failures(log: DataFrame) -> DataFrame:
    """Group failures by `cause`: the full error text, with numbers masked and lines deduplicated.

    Tracebacks therefore group by error location and message, regardless of the number of retries.
    `unresolved_files` counts files not successfully processed since they last failed for that cause.
    """
    masked_lines = F.split(
        F.regexp_replace(F.coalesce("error_text", F.lit("")), "[0-9]+", "#"), "\n"
    )
    failures = log.where("kind = 'failed'").withColumn(
        "cause", F.array_join(F.array_distinct(masked_lines), "\n")
    )
    failures_per_file = (
        deduplicate_log(failures, "cause", "source_file", "logged_at")
        .groupBy("cause", "source_file")
        .agg(
            F.count("*").alias("failures"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )
    latest_successes = (
        log.where("kind = 'processed'")
        .groupBy("source_file")
        .agg(F.max("logged_at").alias("last_success"))
    )
    return (
        Salting.measure(failures, ["source_file"])
        .join(failures_per_file, latest_successes, "left")
        .groupBy("cause")
        .agg(
            F.sum("failures").alias("failures"),
            F.count("source_file").alias("files"),
            F.expr(
                "count(if(last_success > last_seen, NULL, source_file)) AS unresolved_files"
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the causes of past ingestion failures and the number of unresolved files for each."""
    return group_failures(lab.ingest_log(spark, data_dir))
