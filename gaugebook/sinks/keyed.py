"""Table with one row per key, maintained by streaming upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gaugebook.folders import Folder
from gaugebook.sinks.batch_log import PARTS_PER_MERGE, BatchLog


class KeyedTable:
    """A merge-on-read table: micro-batches write changed rows and reads return the latest per key.

    Compaction is size-tiered: every `fold_after` parts of the same size are merged into one,
    leaving older, larger parts untouched. Pass a `schema` if the table may be read before its
    first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        fold_after: int = PARTS_PER_MERGE,
    ) -> None:
        versioned_schema = schema and StructType(
            [*schema, StructField("_batch", LongType())]
        )
        self._log = BatchLog(Folder(spark, path), versioned_schema, fold_after)
        self._keys = keys

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed micro-batch, or None if there is none."""
        return max(map(int, self._log.keys()), default=None)

    def holds(self, batch_id: int) -> bool:
        """Return whether a micro-batch has already been committed."""
        return any(int(key) >= batch_id for key in self._log.keys())

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Idempotently upsert a micro-batch, which must contain at most one row per key."""
        if self.holds(batch_id):
            # A stateful stream commits its state only if the replayed batch is computed.
            changes.write.format("noop").mode("append").save()
            return
        self._log.append(
            str(batch_id), changes.withColumn("_batch", F.lit(batch_id).cast("long"))
        )
        self._log.compact(self._latest)

    def read(self, where: Column | str = "true") -> DataFrame:
        """Return the latest row for each key, optionally filtered by a predicate.

        The predicate is pushed down to the scan, before deduplication, so once it is true for a key
        it must remain true for all later rows of that key.
        """
        df = self._log.read().where(where)
        return (self._latest(df) if len(self._log.keys()) > 1 else df).drop("_batch")

    def _latest(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("_batch"))
        )
        return df.withColumn("_age", row_number).where("_age = 1").drop("_age")
