"""Streaming monitors for storage notifications. Late deliveries are never dropped."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugebook.distributed.sessions import group_by_session
from gaugebook.folders import Folder, materialize, release, create_scratch_folder
from gaugebook.functions.clock import floor_div, micros, utc_hour
from gaugebook.functions.names import rig_folder
from gaugebook.layout import DEFAULT_ZONES, Zones
from gaugebook.operators.events import filter_valid_events, filter_watch_scope
from gaugebook.sinks.batch_log import PARTS_PER_MERGE, BatchLog
from gaugebook.sinks.keyed import KeyedTable
from gaugebook.sources import lab
from gaugebook.streaming.runner import LiveTable, start_upsert_stream, start

_SESSION_SCHEMA = (
    "folder string, burst_start timestamp, burst_end timestamp, notices bigint"
)


def track_first_deliveries(
    events: DataFrame,
    path: str,
    interval: str | None = None,
    late_after: timedelta = timedelta(minutes=10),
) -> LiveTable:
    """Maintain one row per notification with its first delivery, delivery count and `late` flag."""
    first_delivery = F.min(F.struct("delivered_at", "bucket", "name", "event_time"))
    delay_sql = "unix_micros(first.delivered_at) - unix_micros(first.event_time)"
    notifications = (
        events.dropDuplicates(["event_id", "delivered_at"])
        .groupBy("event_id")
        .agg(first_delivery.alias("first"), F.count("*").alias("deliveries"))
        .selectExpr(
            "event_id",
            "first.bucket",
            "first.name",
            "first.event_time",
            "first.delivered_at AS first_delivered_at",
            "deliveries",
            f"{delay_sql} > {micros(late_after)} AS late",
        )
    )
    return start_upsert_stream(notifications, ["event_id"], path, interval)


def stream_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all notifications and return them deduplicated to their first delivery."""
    events = lab.stream_table(spark, data_dir, "arrival_events")
    return track_first_deliveries(
        events, create_scratch_folder(spark, "deliveries").path
    ).wait()


def track_arrival_rates(
    events: DataFrame,
    path: str,
    interval: str | None = None,
    zones: Zones = DEFAULT_ZONES,
) -> LiveTable:
    """Count deliveries, distinct notifications and distinct files per rig folder and UTC hour.

    Streaming does not support distinct aggregations, so rows are deduplicated and then counted.
    The deduplication state is keyed by notification or file, which spreads a high-volume rig
    across all partitions.
    """
    keys = ["folder", "window_start"]
    hourly_events = _filter_report_notifications(events, zones).withColumn(
        "window_start", utc_hour("event_time")
    )
    distinct_items = hourly_events.selectExpr(
        *keys, "stack(2, 'notices', string(event_id), 'files', name) AS (counter, item)"
    ).dropDuplicates()
    counts = (
        hourly_events.selectExpr(*keys, "'deliveries' AS counter")
        .unionByName(distinct_items.drop("item"))
        .groupBy(*keys)
        .agg(
            *(
                F.count_if(F.col("counter") == counter).alias(counter)
                for counter in ("deliveries", "notices", "files")
            )
        )
    )
    return start_upsert_stream(counts, keys, path, interval)


def stream_arrival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all notifications and return report arrival counts per rig folder and hour."""
    events = lab.stream_table(spark, data_dir, "arrival_events")
    return track_arrival_rates(
        events, create_scratch_folder(spark, "rates").path
    ).wait()


def track_upload_bursts(
    events: DataFrame,
    path: str,
    interval: str | None = None,
    zones: Zones = DEFAULT_ZONES,
    gap: timedelta = timedelta(minutes=5),
    min_notices: int = 3,
    parts_per_merge: int = PARTS_PER_MERGE,
) -> LiveTable:
    """Maintain sessions of at least `min_notices` uploads to a rig folder, at most `gap` apart.

    Spark's session windows drop late events and send a whole folder to one task. Instead, the
    notifications are stored in a table, and each micro-batch recomputes only the sessions it can
    affect. Compaction sorts the table by event time, so a batch can skip most data from other days.
    """
    spark = events.sparkSession
    output_dir = Folder(spark, path)
    incoming = _filter_report_notifications(events, zones).select(
        "folder", "event_id", "event_time"
    )
    notices = BatchLog(output_dir / "notices", incoming.schema, parts_per_merge)
    sessions = KeyedTable(
        spark,
        (output_dir / "sessions").path,
        ["folder", "burst_start"],
        StructType.fromDDL(_SESSION_SCHEMA),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not sessions.holds(batch_id):
            stored_batch = notices.append(str(batch_id), batch)
            with _recompute_sessions(
                stored_batch, notices.read(), sessions, gap
            ) as updated_sessions:
                sessions.upsert(updated_sessions, batch_id)
            notices.compact(lambda df: df.distinct().orderBy("event_time"))

    query = start(
        incoming.writeStream.foreachBatch(process_batch),
        output_dir / "_checkpoint",
        interval,
    )
    return LiveTable(
        query, lambda: sessions.read().where(F.col("notices") >= min_notices)
    )


def stream_upload_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all notifications and return the bursts of report uploads from each rig."""
    events = lab.stream_table(spark, data_dir, "arrival_events")
    return track_upload_bursts(
        events, create_scratch_folder(spark, "bursts").path
    ).wait()


def _filter_report_notifications(events: DataFrame, zones: Zones) -> DataFrame:
    in_scope = filter_watch_scope(filter_valid_events(events), zones)
    return in_scope.withColumn("folder", rig_folder(F.col("name"), zones))


@contextmanager
def _recompute_sessions(
    batch: DataFrame, notices: DataFrame, sessions: KeyedTable, gap: timedelta
) -> Iterator[DataFrame]:
    """Recompute only the sessions that the batch's notifications create, extend or merge.

    Time is bucketed into slots of length `gap`, so all notifications in a slot share a session,
    and a notification can only link to adjacent slots. A stored session that was merged into an
    earlier one is returned as a tombstone with `notices` = 0.
    """
    event_micros = F.unix_micros("event_time")
    gap_micros = micros(gap)
    slot_keys = ["folder", "slot"]
    start_micros = F.unix_micros("burst_start")
    end_micros = F.unix_micros("burst_end")

    def explode_slots(lower: Column, upper: Column) -> Column:
        return F.explode(
            F.sequence(floor_div(lower, gap_micros), floor_div(upper, gap_micros))
        ).alias("slot")

    batch_slots = batch.groupBy(
        "folder", floor_div(event_micros, gap_micros).alias("slot")
    ).agg(F.min(event_micros).alias("first"), F.max(event_micros).alias("last"))
    candidate_slots = batch_slots.select(
        explode_slots(F.col("first") - gap_micros, F.col("last") + gap_micros)
    )
    # A session's end never decreases, so once it overlaps these days it keeps matching the filter.
    affected_sessions = materialize(
        sessions.read(
            _overlaps_slot_days(candidate_slots, gap_micros, "burst_start", "burst_end")
        )
        .where("notices > 0")
        .select("*", explode_slots(start_micros - gap_micros, end_micros + gap_micros))
        .join(batch_slots, slot_keys)
        .where(
            (F.col("first") <= end_micros + gap_micros)
            & (F.col("last") >= start_micros - gap_micros)
        )
        .select("folder", "burst_start", "burst_end")
        .distinct()
    )
    session_slots = affected_sessions.select(
        "folder", explode_slots(start_micros, end_micros)
    )
    affected_slots = materialize(
        session_slots.union(batch_slots.select(slot_keys)).distinct()
    )
    day_filter = _overlaps_slot_days(
        affected_slots, gap_micros, "event_time", "event_time"
    )
    candidates = notices.where(day_filter).withColumn(
        "slot", floor_div(event_micros, gap_micros)
    )
    recomputed = group_by_session(
        candidates.join(affected_slots, slot_keys, "left_semi"),
        ["folder"],
        event_micros,
        gap,
    ).agg(
        F.min("event_time").alias("burst_start"),
        F.max("event_time").alias("burst_end"),
        F.count_distinct("event_id").alias("notices"),
    )
    yield (
        recomputed.drop("session")
        .unionByName(affected_sessions.withColumn("notices", F.lit(0)))
        .groupBy("folder", "burst_start")
        .agg(F.max("burst_end").alias("burst_end"), F.max("notices").alias("notices"))
    )
    release(affected_sessions, affected_slots)


def _overlaps_slot_days(
    slots: DataFrame, slot_micros: int, start_col: str, end_col: str
) -> Column:
    """Test whether a time range overlaps any day in `slots`, using literals to allow pushdown."""
    slots_per_day = max(1, micros(timedelta(days=1)) // slot_micros)
    days = {
        day
        for (day,) in slots.select(floor_div(F.col("slot"), slots_per_day))
        .distinct()
        .collect()
    }
    boundary_days = sorted(days ^ {day + 1 for day in days})
    bounds = (
        f"timestamp_micros({day * slots_per_day * slot_micros}L)"
        for day in boundary_days
    )
    range_predicates = (
        f"{end_col} >= {low} AND {start_col} < {high}"
        for low, high in batched(bounds, 2)
    )
    return F.expr(" OR ".join(range_predicates) or "false")
