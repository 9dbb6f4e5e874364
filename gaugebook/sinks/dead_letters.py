"""Dead-letter table for invalid notifications and files that failed ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.folders import Folder, materialize_and_measure, release
from gaugebook.sinks.batch_log import BatchLog

INVALID_NOTICE = "INVALID_NOTICE"

_NOTIFICATION_KEY = ["event_id", "bucket", "name"]
_SCHEMA = """
    event_id bigint, bucket string, name string, cause string, moved_to string,
    batch_no bigint, batch_invalid bigint, batch_failed bigint
"""


class DeadLetters:
    """Stores one row per distinct invalid notification and one per failed upload.

    A failed upload is stored once, even if it has duplicate notifications. Its row holds the error
    code in `cause` and the file's new location in `moved_to`. An invalid notification keeps its
    event_id, bucket and name, with INVALID_NOTICE as its `cause`.

    `batch_no` is the timestamp, in milliseconds, of the batch that recorded the row.
    `batch_invalid` and `batch_failed` are that batch's row counts for each kind.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._log = BatchLog(Folder(spark, path), _SCHEMA)

    def read(self) -> DataFrame:
        return self._log.read()

    def record(
        self, batch_no: int, outcomes: DataFrame, notifications: DataFrame | None
    ) -> int:
        """Store a batch's failed files and invalid notifications.

        Return the number of new invalid notifications. Recording a batch again overwrites its rows.
        """
        dead_letters = outcomes.where("status = 'failed'").selectExpr(
            "bigint(NULL) AS event_id",
            "bucket",
            "source_file AS name",
            "error_code",
            "moved_to",
        )
        if notifications is not None:
            existing_df = self.read().where(
                f"cause = '{INVALID_NOTICE}' AND batch_no != {batch_no}"
            )
            new_df = notifications.select(_NOTIFICATION_KEY).subtract(
                existing_df.select(_NOTIFICATION_KEY)
            )
            dead_letters = dead_letters.union(
                new_df.select("*", F.lit(INVALID_NOTICE), F.lit(None))
            )
        is_notification = F.col("cause") == INVALID_NOTICE
        dead_letters, (num_invalid, num_failed) = materialize_and_measure(
            dead_letters.withColumnRenamed("error_code", "cause"),
            F.count_if(is_notification),
            F.count_if(~is_notification),
        )
        if num_invalid or num_failed:
            batch_exprs = (
                f"{batch_no}L batch_no",
                f"{num_invalid}L batch_invalid",
                f"{num_failed}L batch_failed",
            )
            self._log.append(str(batch_no), dead_letters.selectExpr("*", *batch_exprs))
        release(dead_letters)
        return num_invalid

    def compact(self) -> None:
        """Compact small parts. Call this only when no batch can still be replayed."""
        self._log.compact()
