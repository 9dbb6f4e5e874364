"""Load a batch of reports and move its files without losing or duplicating rows on interruption.

Appending rows and moving files cannot share a transaction. Each batch therefore runs in four
steps, and its progress is checkpointed in a journal folder:

1. Write the validated reports to the journal and mark the batch open. The inbox is not read again
   after this point, so later steps can safely empty it.
2. Append the specimens to the results table. A retry appends only the missing rows.
3. Write the file routes, which also marks the rows as committed.
4. Move the files and record their outcomes. The batch is closed once no failed moves remain.

Jobs on the same inbox share one journal and are serialized by holding its lease for each batch.
"""

import logging
from collections.abc import Callable, Iterator, Sequence, Set
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugebook.folders import Folder, Workspace, create_scratch_folder
from gaugebook.frames import union_all
from gaugebook.layout import DateMode, ReportLayout
from gaugebook.lease import Lease
from gaugebook.operators.conversion import add_lineage, to_results_schema
from gaugebook.operators.extraction import (
    SPECIMEN_SOURCE_COLUMNS,
    parse_and_validate_reports,
    specimen_rows,
)
from gaugebook.operators.outcomes import compute_file_outcomes, route_files
from gaugebook.operators.rejections import explain_rejections
from gaugebook.session import get_parallelism
from gaugebook.sinks.archive import archive_files, resolve_clashes, get_retry_routes
from gaugebook.sinks.batch_log import BatchLog
from gaugebook.sinks.dead_letters import DeadLetters
from gaugebook.sinks.parts import PartStore
from gaugebook.sinks.slices import SlicedDataset
from gaugebook.sinks.tables import Table, append_results
from gaugebook.sources.bucket import Bucket
from gaugebook.sources.reports import fetch_reports

logger = logging.getLogger(__name__)

OUTCOMES_SCHEMA = """
    bucket string, source_file string, version string, processed_at timestamp, status string,
    error_code string, error_detail string, read_error string, rows_inserted bigint,
    destination string, clash boolean, move_attempt int, moved_to string, stored_as string,
    move_error string, sha256 string, backfill string
"""
BATCH_COUNTS_SCHEMA = "processed_at timestamp, bucket string, outcome string, files bigint, rows_inserted bigint"

FILES_PER_BATCH = 1_000_000

_BATCH_TIME_FORMAT = "%Y%m%dT%H%M%S%fZ"
_FILE_KEY = ["bucket", "source_file"]
_UPLOAD_KEY = [*_FILE_KEY, "version"]
_INVALID_NOTIFICATIONS = "invalid_notices"

# Maximum number of file names pushed down to the scan of past outcomes to enable file skipping.
_NAMES_PER_FILTER = 200

# A batch uses more tasks than there are cores only if each task can get this many files.
_FILES_PER_TASK = 1_000

# Maximum number of rejected files logged per batch. The outcomes contain the full list.
_REJECTIONS_LOGGED = 100


class Ingestion:
    """Ingests reports from a bucket into a results table, tracking each batch in a journal.

    Notifications may also reference `other_buckets`, which must have the same zones. A batch holds
    at most `files_per_batch` files and invalid notifications. Failed files and invalid notifications
    trigger a warning and are added to `dead_letters`. `layout` defaults to the table's layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        bucket: Bucket,
        results: Table,
        journal: str,
        layout: ReportLayout | None = None,
        other_buckets: Sequence[Bucket] = (),
        files_per_batch: int = FILES_PER_BATCH,
        dead_letters: DeadLetters | None = None,
    ) -> None:
        if any(other.zones != bucket.zones for other in other_buckets):
            raise ValueError("all buckets must have the same zones")
        self.spark = spark
        self.bucket = bucket
        self.other_buckets = other_buckets
        self.results = results
        self.journal = Folder(spark, journal)
        self.files_per_batch = files_per_batch
        self.dead_letters = dead_letters
        self.lease = Lease(self.journal / "lease")
        self._layout = layout
        self._outcomes = BatchLog(self.journal / "outcomes", OUTCOMES_SCHEMA)
        self._counts = BatchLog(self.journal / "counts", BATCH_COUNTS_SCHEMA)
        self._own_batches: dict[str, Workspace] = {}

    @property
    def buckets(self) -> list[Bucket]:
        return [self.bucket, *self.other_buckets]

    @property
    def layout(self) -> ReportLayout:
        return self._layout or self.results.layout

    def slices(self, df: DataFrame) -> Iterator[DataFrame]:
        """Materialize `df` once and yield it in slices of at most one batch each."""
        scratch = create_scratch_folder(self.spark, "slices")
        yield from SlicedDataset.cut(df, self.files_per_batch, scratch)
        scratch.discard()

    def drain(
        self,
        listing: DataFrame,
        prepare: Callable[[DataFrame], DataFrame],
        keep: str = "",
    ) -> DataFrame:
        """Apply `prepare` to each slice of a listing, commit the reports, and return all outcomes.

        An interruption loses at most one batch of work, and other jobs can run between batches.
        `keep` declares extra outcome columns as a DDL string, e.g. "stored boolean".
        """
        extra_schema = StructType.fromDDL(keep) if keep else StructType()
        schema = StructType([*StructType.fromDDL(OUTCOMES_SCHEMA), *extra_schema])
        outcomes = [self.spark.createDataFrame([], schema).limit(0)]
        for slice_df in self.slices(listing):
            with self.lease.held():
                outcomes.append(self.commit(prepare(slice_df), extra_schema.names))
        return union_all(outcomes)

    def read(
        self, objects: DataFrame, date_mode: DateMode = DateMode.STRICT
    ) -> DataFrame:
        """Fetch and validate objects (bucket, source_file), returning reports ready for `commit`."""
        layout = self.layout
        files = fetch_reports(objects, *self.buckets, tasks=self._tasks)
        hashed = files.withColumn("sha256", F.sha2("content", 256))
        return explain_rejections(
            parse_and_validate_reports(hashed, layout, date_mode), layout
        )

    def commit(
        self,
        reports: DataFrame,
        keep: Sequence[str] = (),
        backfill: str | None = None,
        invalid_notices: DataFrame | None = None,
        unrelated: Set[int] = frozenset(),
    ) -> DataFrame:
        """Load and move validated reports as one batch; return their outcomes and `keep` columns.

        Uploads claimed by an open batch are skipped. A missing object gets no new outcome if one
        already exists for its name. Any reports read before this call must have been read under the
        `lease`. Outcomes are tagged with the `backfill` id, and `invalid_notices` (event_id, bucket,
        name) are recorded with the batch. `unrelated` lists journal entries known to cover only
        other files, which can be skipped when searching past outcomes.
        """
        with self.lease.held():
            # Retries look up the batch's rows by timestamp, and some tables store only milliseconds.
            now = datetime.now(UTC)
            processed_at = now.replace(microsecond=now.microsecond // 1_000 * 1_000)
            batch = (self.journal / "batches").make_workspace(
                processed_at.strftime(_BATCH_TIME_FORMAT)
            )
            self._own_batches[batch.name] = batch
            file_columns = ("bucket", "version", "sha256", "read_error", "error_detail")
            files = self._unclaimed(
                compute_file_outcomes(
                    reports, *file_columns, *SPECIMEN_SOURCE_COLUMNS, *keep
                )
            )
            tagged = files.withColumn("backfill", F.lit(backfill).cast("string"))
            staged = PartStore(batch).write(
                "reports", add_lineage(tagged, processed_at)
            )
            if invalid_notices is not None:
                invalid_notices.write.parquet((batch / _INVALID_NOTIFICATIONS).path)
            self.lease.check()
            (self.journal / "open").touch(batch.name)
            routes = self._load(batch, staged, unrelated=unrelated)
            return self._move(batch, routes, is_replay=False)

    def recover(self) -> list[DataFrame]:
        """Resume batches left open by an interruption or failed move, and return their outcomes."""
        outcomes = []
        with self.lease.held():
            for batch in self._open_batches():
                logger.info("Resuming batch %s", batch.name)
                step, rows = self._latest_step(batch)
                if step == "reports":
                    rows = self._load(batch, rows, retry_of=_parse_batch_time(batch))
                outcomes.append(self._move(batch, rows, is_replay=True))
        return outcomes

    def outcomes(self) -> DataFrame:
        """Return all recorded file outcomes, one row per batch, file and move attempt."""
        return self._outcomes.read()

    def last_entry(self) -> int:
        """Return the sequence number of the latest outcomes entry in the journal."""
        return self._outcomes.last_number()

    def batch_counts(self) -> DataFrame:
        """Return file and row counts per batch, bucket and `outcome` (processed or an error code)."""
        return self._counts.read()

    @property
    def _tasks(self) -> int:
        cores = self.spark.sparkContext.defaultParallelism
        return min(
            get_parallelism(self.spark),
            max(cores, self.files_per_batch // _FILES_PER_TASK),
        )

    def _load(
        self,
        batch: Folder,
        reports: DataFrame,
        retry_of: datetime | None = None,
        unrelated: Set[int] = frozenset(),
    ) -> DataFrame:
        row_count = append_results(
            to_results_schema(specimen_rows(reports)), self.results, retry_of
        )
        logger.info("Batch %s appended %d rows", batch.name, row_count)
        files = self._without_handled(reports.drop(*SPECIMEN_SOURCE_COLUMNS), unrelated)
        routes = route_files(files, self.bucket.zones)
        routes = resolve_clashes(
            routes, self.buckets, self._reserved_names(), tasks=self._tasks
        )
        return self._route(batch, routes)

    def _route(self, batch: Folder, routes: DataFrame) -> DataFrame:
        steps = PartStore(batch)
        attempt = len(steps.paths())
        routes = routes.withColumn("move_attempt", F.lit(attempt))
        return steps.write(f"routes{attempt:08d}", routes)

    def _move(self, batch: Folder, routes: DataFrame, is_replay: bool) -> DataFrame:
        self.lease.check()
        attempt = len(PartStore(batch).paths()) - 1
        metrics = Observation()
        moves = archive_files(
            routes, self.buckets, is_replay, tasks=self._tasks
        ).observe(
            metrics,
            F.count_if(F.col("status") == "failed").alias("failed"),
            F.count("move_error").alias("unmoved"),
        )
        outcomes = self._outcomes.append(f"{batch.name}.{attempt}", moves)
        if attempt == 1:
            self._count(batch, outcomes)
            self._raise_alarm(batch, outcomes, metrics.get.get("failed", 0))
        if unmoved_count := metrics.get.get("unmoved"):
            logger.warning(
                "Batch %s could not move %d files; it stays open",
                batch.name,
                unmoved_count,
            )
            self._route(batch, get_retry_routes(outcomes))
        else:
            self._close(batch)
        return outcomes

    def _raise_alarm(self, batch: Folder, outcomes: DataFrame, failed: int) -> None:
        folder = batch / _INVALID_NOTIFICATIONS
        batch_id = round(_parse_batch_time(batch).timestamp() * 1_000)
        notifications = (
            self.spark.read.parquet(folder.path) if folder.exists() else None
        )
        if self.dead_letters:
            invalid_count = self.dead_letters.record(batch_id, outcomes, notifications)
        else:
            invalid_count = notifications.count() if notifications else 0
        if invalid_count or failed:
            logger.warning(
                "Batch %d: %d invalid notices, %d failed files",
                batch_id,
                invalid_count,
                failed,
            )

    def _count(self, batch: Folder, outcomes: DataFrame) -> None:
        outcome = F.coalesce("error_code", "status").alias("outcome")
        counts = outcomes.groupBy("processed_at", "bucket", outcome).agg(
            F.count("*").alias("files"), F.sum("rows_inserted").alias("rows_inserted")
        )
        counts = self._counts.append(batch.name, counts)
        if logger.isEnabledFor(logging.INFO):
            failures = outcomes.where("status = 'failed'").select(
                *_FILE_KEY, outcome, "error_detail"
            )
            first_failures = failures.orderBy(_FILE_KEY).take(_REJECTIONS_LOGGED + 1)
            for failure in first_failures[:_REJECTIONS_LOGGED]:
                logger.info("Rejected %s/%s with %s: %s", *failure)
            if len(first_failures) > _REJECTIONS_LOGGED:
                logger.info(
                    "Batch %s rejected more files; its outcomes list them", batch.name
                )
            for row in counts.drop("processed_at").toLocalIterator():
                logger.info(
                    "Batch %s, bucket %s, %s: %d files, %d rows", batch.name, *row
                )

    def _close(self, batch: Folder) -> None:
        (self.journal / "open").move_files([batch.name], self.journal / "closed")
        if workspace := self._own_batches.pop(batch.name, None):
            workspace.discard()
        # Defer compaction while any batch is open: a replay must find its own parts to overwrite.
        if not self._open_batches():
            self._outcomes.compact(lambda outcomes: outcomes.orderBy("source_file"))
            self._counts.compact()
            if self.dead_letters:
                self.dead_letters.compact()

    def _unclaimed(self, reports: DataFrame) -> DataFrame:
        claims = [
            self._latest_step(batch)[1].select(_UPLOAD_KEY)
            for batch in self._open_batches()
        ]
        return (
            reports.join(union_all(claims), _UPLOAD_KEY, "left_anti")
            if claims
            else reports
        )

    def _reserved_names(self) -> DataFrame | None:
        steps = map(self._latest_step, self._open_batches())
        routes = [
            rows.select("bucket", "stored_as")
            for step, rows in steps
            if step != "reports"
        ]
        return union_all(routes) if routes else None

    def _without_handled(self, files: DataFrame, unrelated: Set[int]) -> DataFrame:
        missing = files.where("version IS NULL").select(_FILE_KEY)
        history = self._outcomes.read_others(unrelated)
        if history is None or not (missing_rows := missing.take(_NAMES_PER_FILTER + 1)):
            return files
        if len(missing_rows) <= _NAMES_PER_FILTER:
            history = history.where(
                F.col("source_file").isin([row.source_file for row in missing_rows])
            )
        return files.join(
            history.join(missing, _FILE_KEY, "left_semi"), _FILE_KEY, "left_anti"
        )

    def _open_batches(self) -> list[Folder]:
        return [
            self.journal / "batches" / name for name in (self.journal / "open").names()
        ]

    @staticmethod
    def _latest_step(batch: Folder) -> tuple[str, DataFrame]:
        steps = PartStore(batch)
        name = max(steps.paths())
        return name, steps.read([name])


def _parse_batch_time(batch: Folder) -> datetime:
    return datetime.strptime(batch.name.partition("-")[0], _BATCH_TIME_FORMAT).replace(
        tzinfo=UTC
    )
