"""Start streaming queries and upsert streaming aggregations into tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugebook.folders import Folder
from gaugebook.session import (
    TIMESTAMP_PUSHDOWN_CONF,
    SHUFFLE_PARTITIONS_KEY,
    get_parallelism,
)
from gaugebook.sinks.keyed import KeyedTable

# Late data is never dropped, so there is no watermark to evict state. RocksDB keeps the state on
# disk instead of the heap, and changelog checkpointing uploads only each micro-batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a `read` function that returns its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


def start(
    writer: DataStreamWriter, checkpoint: Folder, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every `interval` (e.g. "1 minute"), or `availableNow` if None."""
    spark = checkpoint.spark
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    shuffle_conf = {SHUFFLE_PARTITIONS_KEY: str(get_parallelism(spark))}
    with _with_default_conf(
        spark, _STATE_STORE_CONF | TIMESTAMP_PUSHDOWN_CONF | shuffle_conf
    ):
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint.path)


def start_upsert_stream(
    aggregated_df: DataFrame, keys: Sequence[str], path: str, interval: str | None
) -> LiveTable:
    """Start a query that upserts the aggregate rows updated by each micro-batch into a table."""
    spark = aggregated_df.sparkSession
    table = KeyedTable(spark, path, keys, aggregated_df.schema)
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return LiveTable(
        start(writer, Folder(spark, path) / "_checkpoint", interval), table.read
    )


@contextmanager
def _with_default_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily set defaults for unset session configs. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
