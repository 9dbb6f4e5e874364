"""Streaming source for report files in the inbox.

On every trigger, tasks list the inbox as they do for a batch job. Unlike Spark's file stream source,
this does no listing on the driver, and it detects hidden files, empty files and re-uploads under an
existing name.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gaugebook.sources.bucket import Bucket, BucketClient
from gaugebook.sources.reports import (
    fetch_reports,
    get_prefix_folder,
    list_reports,
    look_up_reports,
)

# Event time advances by one tick per trigger, so nothing depends on trigger duration or interval.
_TICK_MILLIS = 1_000

# A listing returns every upload on every trigger, but an inventory may omit one for a long time.
_LISTING_RECHECK_INTERVAL = 1
_INVENTORY_RECHECK_INTERVAL = 60

# Each group passed to Python costs milliseconds, so state is sharded by a hash of the file name.
# Changing this value invalidates existing checkpoints.
_SHARDS = 8_192


def stream_reports(
    spark: SparkSession,
    bucket: Bucket,
    inventory: DataFrame | None = None,
    recheck_interval: int | None = None,
) -> DataFrame:
    """Stream pending reports and their contents, with the same schema as `scan_reports`.

    Each upload is emitted once per checkpoint, however long it stays in the inbox. The state holds
    one entry per file name in the inbox. An upload not seen for `recheck_interval` triggers is looked
    up, and its entry is evicted only if the store confirms that the upload is gone.
    """
    default_interval = (
        _LISTING_RECHECK_INTERVAL if inventory is None else _INVENTORY_RECHECK_INTERVAL
    )
    pending_files = stream_pending_files(spark, bucket, inventory).select(
        "source_file", "version", F.unix_micros("updated_at").alias("micros")
    )
    # Only ticks have an event time, so file rows are never late and the watermark advances even
    # when the inbox is empty.
    ticks = _create_trigger_stream(spark).selectExpr(
        "'' AS source_file", "0L AS micros", "timestamp AS tick"
    )
    new_uploads = (
        pending_files.unionByName(ticks, allowMissingColumns=True)
        .withWatermark("tick", "0 seconds")
        .withColumn("shard", F.pmod(F.xxhash64("source_file"), F.lit(_SHARDS)))
        .groupBy("shard")
        .applyInPandasWithState(
            _DeliveredVersionTracker(
                bucket, (recheck_interval or default_interval) * _TICK_MILLIS
            ).first_sightings,
            "source_file string, micros long, version string",
            "names array<string>, versions array<string>, deadlines array<long>",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    columns = "source_file", F.timestamp_micros("micros").alias("updated_at"), "version"
    return fetch_reports(
        new_uploads.select(F.lit(bucket.name).alias("bucket"), *columns), bucket
    )


def stream_pending_files(
    spark: SparkSession, bucket: Bucket, inventory: DataFrame | None = None
) -> DataFrame:
    """List all pending files in every micro-batch, for jobs that move them out of the inbox.

    If `inventory` is given (a stream from the store with a `name` column), look up the incoming
    names instead of listing the inbox.
    """
    prefix = bucket.zones.watch
    if inventory is not None:
        return look_up_reports(inventory, bucket, prefix)
    root_folder_df = _create_trigger_stream(spark).select(
        F.lit(get_prefix_folder(prefix)).alias("name")
    )
    return list_reports(root_folder_df, bucket, prefix)


def _create_trigger_stream(spark: SparkSession) -> DataFrame:
    return spark.readStream.load(
        format="rate-micro-batch",
        rowsPerBatch=1,
        numPartitions=1,
        advanceMillisPerBatch=_TICK_MILLIS,
    )


def _latest(batches: Iterable[pd.DataFrame]) -> dict[str, tuple[int, str]]:
    """Return the timestamp and version of the latest upload per name, skipping unnamed tick rows."""
    latest = {}
    for pdf in batches:
        for name, upload in zip(pdf["source_file"], zip(pdf["micros"], pdf["version"])):
            if name:
                latest[name] = max(upload, latest.get(name, upload))
    return latest


@dataclass(frozen=True)
class _DeliveredVersionTracker:
    """Deduplicates a shard's uploads, tracking each name's last emitted version and recheck time."""

    bucket: Bucket
    patience_millis: int

    def first_sightings(
        self, shard: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        watermark = state.getCurrentWatermarkMs()
        next_deadline = watermark + self.patience_millis
        names, *state_arrays = state.getOption or ((), (), ())
        versions, deadlines = (dict(zip(names, values)) for values in state_arrays)
        new_uploads = []
        for name, (micros, version) in _latest(
            () if state.hasTimedOut else batches
        ).items():
            if versions.get(name) != version:
                new_uploads.append((name, micros, version))
            versions[name], deadlines[name] = version, next_deadline
        for name in [
            name for name, deadline in deadlines.items() if deadline < watermark
        ]:
            if self._has_left(name, versions[name]):
                del versions[name], deadlines[name]
            else:
                deadlines[name] = next_deadline
        if versions:
            state.update(
                (list(versions), list(versions.values()), list(deadlines.values()))
            )
            state.setTimeoutTimestamp(min(deadlines.values()))
        elif state.exists:
            state.remove()
        if new_uploads:
            yield pd.DataFrame(
                new_uploads, columns=["source_file", "micros", "version"]
            )

    def _has_left(self, name: str, version: str) -> bool:
        """Return whether this version is confirmed gone; False if the store fails or is unmounted."""
        try:
            return self._client.stat(name).version != version and self._is_reachable
        except OSError:
            return False

    @cached_property
    def _client(self) -> BucketClient:
        return self.bucket.connect()

    @cached_property
    def _is_reachable(self) -> bool:
        return self._client.exists()
