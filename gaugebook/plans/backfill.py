"""Process the entire inbox backlog in one batch run.

The inbox is listed once, and the listing is stored in the journal as batch-sized slices. Completed
slices are checkpointed, so an interrupted run resumes at the next slice without listing again.
"""

import logging
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.distributed.joins import lookup_join
from gaugebook.folders import Folder
from gaugebook.frames import union_all
from gaugebook.layout import DateMode
from gaugebook.operators.extraction import select_records
from gaugebook.operators.outcomes import summarize_run
from gaugebook.plans.ingestion import Ingestion
from gaugebook.sinks.parts import PartStore
from gaugebook.sinks.slices import SlicedDataset
from gaugebook.sources.reports import list_pending_reports

logger = logging.getLogger(__name__)


def run_backfill(
    ingestion: Ingestion,
    date_mode: DateMode = DateMode.STRICT,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Load all valid pending reports, archive or quarantine each file, and record the totals.

    If an earlier backfill is incomplete, this call resumes it instead, and reports uploaded under
    new names since then are left for the next run. The totals cover the whole backfill plus any
    interrupted batches it recovered from other jobs. Files that only needed a move retry are not
    counted twice. `table_rows` is read back from the table.
    """
    recovered = ingestion.recover()
    listings = PartStore(ingestion.journal / "listings")
    new_listing = None
    backfill_id = next(iter(listings.paths()), None)
    if backfill_id is None:
        backfill_id = str(time.time_ns())
        with listings.attempt(backfill_id) as new_listing:
            pending = list_pending_reports(ingestion.spark, ingestion.bucket, inventory)
            SlicedDataset.cut(pending, ingestion.files_per_batch, new_listing)
    else:
        logger.warning(
            "Resuming backfill %s; run it again for reports that came since",
            backfill_id,
        )
    while _commit_next_slice(
        ingestion, listings, backfill_id, date_mode, is_stale=not new_listing
    ):
        pass

    in_backfill = F.col("backfill").eqNullSafe(backfill_id)
    batches = [
        ingestion.outcomes().where(in_backfill),
        *(batch.where(~in_backfill) for batch in recovered),
    ]
    outcomes = union_all(
        batch.where("move_attempt = 1").select("status", "rows_inserted")
        for batch in batches
    )
    table_rows = F.lit(ingestion.results.read().count()).cast("long")
    totals = summarize_run(outcomes).withColumns(
        {"table_rows": table_rows, "finished_at": F.current_timestamp()}
    )
    saved_totals = _backfill_log(ingestion).write(backfill_id, totals)
    with ingestion.lease.held():
        listings.retire([backfill_id])
        if new_listing:
            new_listing.discard()
    return saved_totals.drop("finished_at")


def read_backfill_history(ingestion: Ingestion) -> DataFrame:
    """Return the totals and `finished_at` timestamp of every backfill in the journal."""
    return _backfill_log(ingestion).read()


def archive_without_loading(
    ingestion: Ingestion, inventory: DataFrame | None = None
) -> DataFrame:
    """Archive or quarantine pending reports without loading them, for an inbox loaded elsewhere.

    Returns each file's `destination`, a name collision flag (`clash`), and its `stored_as` name.
    """

    def read_without_records(objects: DataFrame) -> DataFrame:
        return select_records(ingestion.read(objects), F.array().cast("array<int>"))

    ingestion.recover()
    pending = list_pending_reports(ingestion.spark, ingestion.bucket, inventory)
    outcomes = ingestion.drain(pending, read_without_records)
    # Also flag collisions across batches, where the first file found its destination available.
    collisions = outcomes.groupBy("destination").count().where("count > 1")
    return lookup_join(outcomes, collisions, ["destination"], "left").selectExpr(
        "source_file", "destination", "clash OR count IS NOT NULL AS clash", "stored_as"
    )


def _commit_next_slice(
    ingestion: Ingestion,
    listings: PartStore,
    backfill_id: str,
    date_mode: DateMode,
    is_stale: bool,
) -> bool:
    """Commit the next slice and return whether any remain. The lease serializes concurrent jobs."""
    with ingestion.lease.held():
        if (path := listings.paths().get(backfill_id)) is None:
            return False
        listing = Folder(ingestion.spark, path)
        slices = SlicedDataset(listing)
        slice_index = len((listing / "done").names())
        if slice_index == len(slices):
            return False
        objects = slices[slice_index]
        if is_stale:
            file_names = objects.selectExpr("source_file AS name")
            objects = list_pending_reports(
                ingestion.spark, ingestion.bucket, inventory=file_names
            )
        ingestion.commit(ingestion.read(objects, date_mode), backfill=backfill_id)
        (listing / "done").touch(str(slice_index))
    logger.info(
        "Backfill %s has done %d of %d slices",
        backfill_id,
        slice_index + 1,
        len(slices),
    )
    return slice_index + 1 < len(slices)


def _backfill_log(ingestion: Ingestion) -> PartStore:
    return PartStore(ingestion.journal / "backfills")
