"""Ingestion log monitors. Records may be duplicated, out of order or arbitrarily late."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugebook.distributed.joins import salted_join
from gaugebook.folders import Folder, create_scratch_folder
from gaugebook.functions.clock import micros
from gaugebook.sinks.batch_log import PARTS_PER_MERGE, BatchLog
from gaugebook.sinks.keyed import KeyedTable
from gaugebook.sources import lab
from gaugebook.streaming.runner import LiveTable, start_upsert_stream, start

_CALL_SCHEMA = """
    run_id bigint, source_file string, received_at timestamp, outcome string, duration_ms bigint
"""


def track_file_status(
    log: DataFrame, path: str, interval: str | None = None
) -> LiveTable:
    """Maintain one row per file with its latest status and its attempt and failure counts."""
    latest_record = F.max(
        F.struct("logged_at", "log_id", "kind", "moved_to", "rows_inserted")
    )
    file_status = (
        log.where("kind IN ('processed', 'failed') AND source_file IS NOT NULL")
        .select(
            "log_id", "logged_at", "kind", "source_file", "moved_to", "rows_inserted"
        )
        .dropDuplicates(["log_id"])
        .groupBy("source_file")
        .agg(
            latest_record.alias("latest"),
            F.count("*").alias("attempts"),
            F.expr("count_if(kind = 'failed')").alias("failures"),
        )
        .selectExpr(
            "source_file",
            "latest.kind AS status",
            "latest.moved_to",
            "latest.rows_inserted",
            "latest.logged_at AS last_logged_at",
            "attempts",
            "failures",
        )
    )
    return start_upsert_stream(file_status, ["source_file"], path, interval)


def stream_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return the latest status of each file."""
    log = lab.stream_table(spark, data_dir, "ingest_log")
    return track_file_status(log, create_scratch_folder(spark, "status").path).wait()


def track_call_durations(
    log: DataFrame,
    path: str,
    interval: str | None = None,
    timeout: timedelta = timedelta(minutes=10),
    parts_per_merge: int = PARTS_PER_MERGE,
) -> LiveTable:
    """Maintain one row per event handler call with its `outcome` and `duration_ms`.

    A call is marked timed_out until a completion record logged within `timeout` of it arrives.
    A stream-stream join would drop late records, so records are stored in a table instead, and each
    micro-batch recomputes the calls it references. Compaction sorts the table by run ID.
    """
    spark = log.sparkSession
    output_dir = Folder(spark, path)
    incoming = log.where(
        "entry_point = 'event' AND kind IN ('received', 'processed', 'failed', 'skipped')"
    ).select("run_id", "logged_at", "log_id", "kind", "source_file")
    records = BatchLog(output_dir / "records", incoming.schema, parts_per_merge)
    calls = KeyedTable(
        spark, (output_dir / "calls").path, ["run_id"], StructType.fromDDL(_CALL_SCHEMA)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if calls.holds(batch_id):
            return
        stored_batch = records.append(str(batch_id), batch)
        # Run IDs increase over time, so a range filter lets the scan skip files of older records.
        run_id_range = stored_batch.agg(F.min("run_id"), F.max("run_id")).first()
        candidates = records.read().where(F.col("run_id").between(*run_id_range))
        calls.upsert(
            _match_call_records(
                candidates, stored_batch.select("run_id").distinct(), timeout
            ),
            batch_id,
        )
        records.compact(lambda df: df.distinct().orderBy("run_id", "log_id"))

    query = start(
        incoming.writeStream.foreachBatch(process_batch),
        output_dir / "_checkpoint",
        interval,
    )
    return LiveTable(query, calls.read)


def stream_call_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return the outcome and duration of each event handler call."""
    log = lab.stream_table(spark, data_dir, "ingest_log")
    return track_call_durations(log, create_scratch_folder(spark, "calls").path).wait()


def _match_call_records(
    records: DataFrame, run_ids: DataFrame, timeout: timedelta
) -> DataFrame:
    """Join each given run's first received record to its first completion within `timeout`."""
    received = (
        records.where("kind = 'received'")
        .groupBy("run_id")
        .agg(F.min(F.struct("logged_at", "log_id", "source_file")).alias("first"))
        .join(run_ids, "run_id")
        .selectExpr("run_id", "first.source_file", "first.logged_at AS received_at")
    )
    completions = records.where("kind != 'received'").drop("source_file")
    first_completions = (
        salted_join(completions, received, ["run_id"])
        .withColumn(
            "elapsed", F.unix_micros("logged_at") - F.unix_micros("received_at")
        )
        .where(F.col("elapsed").between(0, micros(timeout)))
        .groupBy("run_id")
        .agg(F.min(F.struct("elapsed", "log_id", "kind")).alias("ending"))
    )
    return received.join(first_completions, "run_id", "left").selectExpr(
        *received.columns,
        "coalesce(ending.kind, 'timed_out') AS outcome",
        "ending.elapsed div 1000 AS duration_ms",
    )
