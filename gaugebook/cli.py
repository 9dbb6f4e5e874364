"""Command-line interface. Run with `python -m gaugebook COMMAND` or through spark-submit."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugebook.audits.backlog import record_rejections
from gaugebook.audits.custody import verify_archive
from gaugebook.audits.uploads import reconcile_uploads
from gaugebook.catalog import find_queries
from gaugebook.folders import Folder
from gaugebook.layout import DEFAULT_ZONES, DateMode, TemplateChange, Zones
from gaugebook.operators.events import filter_watch_scope
from gaugebook.plans import maintenance, recovery, retirement
from gaugebook.plans.backfill import archive_without_loading, run_backfill
from gaugebook.plans.curation import curate_results
from gaugebook.plans.history import write_revision_history
from gaugebook.plans.ingestion import FILES_PER_BATCH, Ingestion
from gaugebook.plans.migration import migrate_from_archive
from gaugebook.plans.restoration import restore_specimens
from gaugebook.plans.rollback import roll_back
from gaugebook.plans.small_files import SMALL_FILE_BYTES, merge_small_files
from gaugebook.schema import (
    ARRIVAL_EVENTS_SCHEMA,
    BUCKET_OBJECTS_SCHEMA,
    INGEST_LOG_SCHEMA,
    SPECIMEN_RESULTS_SCHEMA,
)
from gaugebook.session import build_session
from gaugebook.sinks.connectors import ConnectorTable
from gaugebook.sinks.dead_letters import DeadLetters
from gaugebook.sinks.tables import CatalogTable, ParquetTable, Table
from gaugebook.sources.bucket import Bucket
from gaugebook.sources.reports import fetch_reports, list_zone, scan_reports
from gaugebook.streaming import arrivals, changes, log_monitors, strength
from gaugebook.streaming.ingest import latest_outcomes, run_ingest_stream, watch_inbox

_MONITORS = {
    "first-deliveries": (arrivals.track_first_deliveries, ARRIVAL_EVENTS_SCHEMA),
    "arrival-rates": (arrivals.track_arrival_rates, ARRIVAL_EVENTS_SCHEMA),
    "upload-bursts": (arrivals.track_upload_bursts, ARRIVAL_EVENTS_SCHEMA),
    "file-status": (log_monitors.track_file_status, INGEST_LOG_SCHEMA),
    "call-durations": (log_monitors.track_call_durations, INGEST_LOG_SCHEMA),
    "pellet-statistics": (strength.track_pellet_statistics, SPECIMEN_RESULTS_SCHEMA),
}


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)


_OPTIONS = {
    "--bucket": dict(required=True, help="the bucket's root, as a path or URI"),
    "--bucket-name": dict(
        default=Bucket.name, help="what storage notices call the bucket"
    ),
    "--other-bucket": dict(
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "ROOT"),
        help="a further bucket",
    ),
    "--watch": dict(
        default=DEFAULT_ZONES.watch, help="the prefix under which reports wait"
    ),
    "--processed": dict(
        default=DEFAULT_ZONES.processed, help="the prefix of the archive"
    ),
    "--failed": dict(default=DEFAULT_ZONES.failed, help="the prefix of the quarantine"),
    "--results": dict(
        required=True, help="the results: a folder, table:NAME or connector:SOURCE"
    ),
    "--results-option": dict(
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="for that connector",
    ),
    "--journal": dict(required=True, help="a folder that all jobs on this inbox share"),
    "--files-per-batch": dict(
        type=int, default=FILES_PER_BATCH, help="the most in one commit"
    ),
    "--dead-letters": dict(
        help="the folder of a table for invalid notices and failed files"
    ),
    "--dates": dict(
        choices=list(DateMode), default=DateMode.STRICT, help="how to read times"
    ),
    "--inventory": dict(
        help="a Parquet table of object names, to use instead of listing"
    ),
    "--source": dict(
        required=True, help="the folder in which notices or other rows arrive"
    ),
    "--format": dict(default="parquet", help="the format of the files in that folder"),
    "--files-per-trigger": dict(
        type=int, help="the most files of that folder to read at once"
    ),
    "--every": dict(help='keep running at this interval, such as "1 minute"'),
    "--target": dict(required=True, help="the folder of the table to write"),
    "--quarantine": dict(
        required=True, help="the folder of the table of implausible rows"
    ),
    "--log": dict(
        required=True, help="the Parquet table of past ingestion's log records"
    ),
    "--since": dict(required=True, type=_instant, help="an ISO time; UTC by default"),
    "--before": dict(required=True, type=_instant, help="an ISO time; UTC by default"),
    "--cold": dict(required=True, help="the folder of the table of retired reports"),
    "--retired-to": dict(
        help="the folder of retired reports, which then do not count as missing"
    ),
    "--small-bytes": dict(
        type=int, default=SMALL_FILE_BYTES, help="merge files below this size"
    ),
    "--follow-changes": dict(
        action="store_true", help="go on when the table is changed in place"
    ),
    "--from-version": dict(
        type=int, help="replay the changes from this version of the table on"
    ),
    "--add-column": dict(
        nargs=2,
        action="append",
        default=[],
        metavar=("COLUMN", "HEADER"),
        help="a new measurement",
    ),
    "--rename-header": dict(
        nargs=2,
        action="append",
        default=[],
        metavar=("HEADER", "COLUMN"),
        help="a new header",
    ),
    "--data": dict(required=True, help="the folder that holds the lab's four tables"),
    "--output": dict(
        help="write the result to this new Parquet folder instead of showing it"
    ),
    "monitor": dict(choices=list(_MONITORS)),
    "name": dict(help="a name that the queries command lists"),
}
_ZONE_OPTIONS = ("--watch", "--processed", "--failed")
_BUCKET_OPTIONS = ("--bucket", "--bucket-name", *_ZONE_OPTIONS)
_RESULTS_OPTIONS = ("--results", "--results-option")
_INGESTION_OPTIONS = (*_BUCKET_OPTIONS, *_RESULTS_OPTIONS, "--journal")
_BATCH_OPTIONS = (*_INGESTION_OPTIONS, "--files-per-batch", "--dead-letters")
_STREAM_OPTIONS = ("--source", "--format", "--files-per-trigger", "--every")
_REWRITE_OPTIONS = (*_RESULTS_OPTIONS, "--target")


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load and move every pending report."""
    return run_backfill(
        _build_ingestion(spark, args), args.dates, _read_inventory(spark, args)
    )


def listen(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest reports as their storage notifications arrive."""
    ingestion = _build_ingestion(spark, args)
    events = _source(spark, args, ARRIVAL_EVENTS_SCHEMA)
    run_ingest_stream(events, ingestion, args.dates, args.every).awaitTermination()
    return latest_outcomes(ingestion)


def watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest reports as they land in the inbox."""
    ingestion = _build_ingestion(spark, args)
    inventory_reader = spark.readStream.schema("name string")
    inventory = inventory_reader.parquet(args.inventory) if args.inventory else None
    watch_inbox(ingestion, args.dates, args.every, inventory).awaitTermination()
    return latest_outcomes(ingestion)


def archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Archive every pending report without loading it."""
    return archive_without_loading(
        _build_ingestion(spark, args), _read_inventory(spark, args)
    )


def resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drain the inbox, moving already loaded files without reloading them."""
    return recovery.resume_interrupted(
        _build_ingestion(spark, args), _read_inventory(spark, args)
    )


def retry(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retry quarantined reports and load the valid ones."""
    return recovery.retry_quarantined(
        _build_ingestion(spark, args), _read_inventory(spark, args)
    )


def sweep(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest pending reports whose storage notification was lost."""
    events = spark.read.load(args.source, args.format, ARRIVAL_EVENTS_SCHEMA)
    return recovery.sweep_missed(
        _build_ingestion(spark, args), events, _read_inventory(spark, args)
    )


def upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert pending reports, replacing existing rows with the same file name."""
    files = scan_reports(spark, _bucket(spark, args), _read_inventory(spark, args))
    return maintenance.upsert_reports(_prepare_mutable_results(spark, args), files)


def repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Repair swapped and missing test timestamps from the archived reports."""
    ingestion = _build_ingestion(spark, args)
    table = _prepare_mutable_results(spark, args)
    archived = _read_archived_reports(spark, args)
    zones = ingestion.bucket.zones
    return maintenance.repair_dates(table, archived, ingestion.outcomes(), zones=zones)


def restore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restore specimens missing from the results, using the archived reports."""
    ingest_log = spark.read.schema(INGEST_LOG_SCHEMA).parquet(args.log)
    return restore_specimens(
        _prepare_mutable_results(spark, args),
        _read_archived_reports(spark, args),
        ingest_log,
    )


def rollback(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete the rows loaded since a timestamp and move their reports back to the inbox."""
    return roll_back(_build_ingestion(spark, args), args.since)


def migrate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a report template change and backfill existing rows from the archived reports."""
    ingestion = _build_ingestion(spark, args)
    inventory = _read_inventory(spark, args)
    change = TemplateChange(dict(args.add_column), dict(args.rename_header))
    table = _open_versioned_results(spark, args)
    return migrate_from_archive(
        table, ingestion.bucket, change, ingestion.outcomes(), inventory
    )


def retire(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy old archived and quarantined reports into a cold storage table."""
    bucket = _bucket(spark, args)
    cold_store = retirement.ColdStore(spark, args.cold)
    results = _results(spark, args)
    inventory = _read_inventory(spark, args)
    return retirement.retire_from_bucket(
        bucket, results, cold_store, args.before, inventory
    )


def releasable(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the objects that have a verified copy in cold storage and are safe to delete."""
    return retirement.find_deletable_objects(
        _bucket(spark, args), retirement.ColdStore(spark, args.cold)
    )


def verify(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the archived and quarantined reports that fail the integrity check."""
    cold_store = (
        retirement.ColdStore(spark, args.retired_to) if args.retired_to else None
    )
    audit_results = verify_archive(
        _build_ingestion(spark, args), cold_store, _read_inventory(spark, args)
    )
    return audit_results.where("verdict NOT IN ('intact', 'retired')")


def unread(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the notified uploads that were overwritten or deleted before ingestion read them."""
    events = spark.read.load(args.source, args.format, ARRIVAL_EVENTS_SCHEMA)
    upload_statuses = reconcile_uploads(_build_ingestion(spark, args), events)
    return upload_statuses.where("fate IN ('superseded', 'vanished')")


def versions(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the versions of the results table, newest first."""
    return (
        _open_versioned_results(spark, args)
        .log.history()
        .orderBy("version_no", ascending=False)
    )


def replicate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a replica in sync with the results table and list the inserts and deletes."""
    table = _open_versioned_results(spark, args)
    replica = _open_target(spark, args)
    return changes.replicate(table, replica, args.from_version, args.every).wait()


def explain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the validation errors of each pending report that would be rejected."""
    files = scan_reports(spark, _bucket(spark, args), _read_inventory(spark, args))
    return record_rejections(files, _open_target(spark, args))


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the corrected specimens for analysts, and quarantine the implausible ones."""
    quarantine = ParquetTable(spark, args.quarantine)
    return curate_results(
        _results(spark, args).read(), _open_target(spark, args), quarantine
    )


def deduplicate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the results without superseded loads or duplicate specimens."""
    return maintenance.deduplicate(
        _results(spark, args).read(), _open_target_with_template(spark, args)
    )


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the results partitioned by test month."""
    return maintenance.compact_by_month(
        _results(spark, args).read(), _open_target_with_template(spark, args)
    )


def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the small data files of the results table without stopping ingestion."""
    return merge_small_files(_open_versioned_results(spark, args), args.small_bytes)


def history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the revision history of every specimen."""
    return write_revision_history(
        _results(spark, args).read(), _open_target(spark, args)
    )


def monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a table up to date from a stream of notifications, log records or results."""
    start_monitor, schema = _MONITORS[args.monitor]
    if args.format != "parquet":
        return start_monitor(
            _source(spark, args, schema), args.target, args.every
        ).wait()
    table = ParquetTable(spark, args.source, schema)
    if args.follow_changes:
        if start_monitor is not strength.track_pellet_statistics:
            raise SystemExit("only pellet-statistics can follow changes in place")
        return strength.track_pellet_statistics_from_changes(
            table, args.target, args.every
        ).wait()
    return start_monitor(
        table.stream(args.files_per_trigger), args.target, args.every
    ).wait()


def alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Flag outlier specimens against their material's history, from a stream of bucket objects."""
    objects = _source(spark, args, BUCKET_OBJECTS_SCHEMA)
    pending = filter_watch_scope(
        objects, Zones(args.watch, args.processed, args.failed)
    )
    files = pending.withColumnRenamed("name", "source_file")
    results = _results(spark, args).read()
    return strength.raise_strength_alerts(
        files, results, args.target, args.every
    ).wait()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query against a data folder."""
    if (query_fn := find_queries().get(args.name)) is None:
        raise SystemExit(
            f"there is no query {args.name}; the queries command lists them"
        )
    return query_fn(spark, args.data)


_COMMANDS: dict[Callable[[SparkSession, Namespace], DataFrame], tuple[str, ...]] = {
    backfill: (*_BATCH_OPTIONS, "--dates", "--inventory"),
    listen: (*_BATCH_OPTIONS, *_STREAM_OPTIONS, "--other-bucket", "--dates"),
    watch: (*_BATCH_OPTIONS, "--dates", "--every", "--inventory"),
    archive: (*_BATCH_OPTIONS, "--inventory"),
    resume: (*_BATCH_OPTIONS, "--inventory"),
    retry: (*_BATCH_OPTIONS, "--inventory"),
    sweep: (*_BATCH_OPTIONS, "--source", "--format", "--inventory"),
    upsert: (*_BUCKET_OPTIONS, *_REWRITE_OPTIONS, "--inventory"),
    repair: (*_INGESTION_OPTIONS, "--target", "--inventory"),
    restore: (*_BUCKET_OPTIONS, *_REWRITE_OPTIONS, "--log", "--inventory"),
    rollback: (*_INGESTION_OPTIONS, "--since"),
    migrate: (*_INGESTION_OPTIONS, "--add-column", "--rename-header", "--inventory"),
    retire: (*_BUCKET_OPTIONS, *_RESULTS_OPTIONS, "--cold", "--before", "--inventory"),
    releasable: (*_BUCKET_OPTIONS, "--cold"),
    verify: (*_INGESTION_OPTIONS, "--other-bucket", "--retired-to", "--inventory"),
    unread: (*_INGESTION_OPTIONS, "--other-bucket", "--source", "--format"),
    versions: ("--results",),
    replicate: (*_REWRITE_OPTIONS, "--from-version", "--every"),
    explain: (*_BUCKET_OPTIONS, "--target", "--inventory"),
    publish: (*_REWRITE_OPTIONS, "--quarantine"),
    deduplicate: _REWRITE_OPTIONS,
    compact: _REWRITE_OPTIONS,
    merge: ("--results", "--small-bytes"),
    history: _REWRITE_OPTIONS,
    monitor: ("monitor", *_STREAM_OPTIONS, "--target", "--follow-changes"),
    alerts: (*_STREAM_OPTIONS, *_ZONE_OPTIONS, *_RESULTS_OPTIONS, "--target"),
    query: ("name", "--data"),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query_fn in find_queries().items():
            print(f"{name}: {query_fn.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gaugebook").setLevel(logging.INFO)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gaugebook")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*options, "--output"):
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the queries.")
    return parser


def _bucket(
    spark: SparkSession, args: Namespace, name: str = "", root: str = ""
) -> Bucket:
    root = Folder(spark, root or args.bucket).qualified().path
    bucket = Bucket(
        root, Zones(args.watch, args.processed, args.failed), name or args.bucket_name
    )
    if not bucket.connect().exists():
        raise SystemExit(f"there is no bucket at {root}")
    return bucket


def _read_archived_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    bucket = _bucket(spark, args)
    listing = list_zone(
        spark, bucket, bucket.zones.processed, _read_inventory(spark, args)
    )
    return fetch_reports(listing, bucket)


def _results(spark: SparkSession, args: Namespace) -> Table:
    if args.results.startswith("table:"):
        return CatalogTable(spark, args.results.removeprefix("table:"))
    if args.results.startswith("connector:"):
        source = args.results.removeprefix("connector:")
        return ConnectorTable(spark, source, dict(args.results_option))
    return ParquetTable(spark, args.results)


def _open_versioned_results(spark: SparkSession, args: Namespace) -> ParquetTable:
    if not isinstance(results := _results(spark, args), ParquetTable):
        raise SystemExit(f"{args.command} needs a results table in a folder")
    return results


def _source(spark: SparkSession, args: Namespace, schema: StructType) -> DataFrame:
    read_options = (
        {"maxFilesPerTrigger": args.files_per_trigger} if args.files_per_trigger else {}
    )
    return spark.readStream.load(args.source, args.format, schema, **read_options)


def _is_in_place(spark: SparkSession, args: Namespace) -> bool:
    target, results = (
        Folder(spark, path.rstrip("/")) for path in (args.target, args.results)
    )
    is_folder = not args.results.startswith(("table:", "connector:"))
    return is_folder and target.qualified() == results.qualified()


def _open_target_with_template(spark: SparkSession, args: Namespace) -> ParquetTable:
    """Open the target table for result rows, inheriting the results table's report template."""
    results = _results(spark, args)
    inherits_template = isinstance(results, ParquetTable) and not _is_in_place(
        spark, args
    )
    return ParquetTable(
        spark, args.target, origin=results if inherits_template else None
    )


def _open_target(spark: SparkSession, args: Namespace) -> ParquetTable:
    return ParquetTable(spark, args.target)


def _prepare_mutable_results(spark: SparkSession, args: Namespace) -> ParquetTable:
    """Return the table to modify in place: the results table itself, or a copy at the target."""
    target = _open_target_with_template(spark, args)
    if not _is_in_place(spark, args):
        target.replace(_results(spark, args).read())
    return target


def _build_ingestion(spark: SparkSession, args: Namespace) -> Ingestion:
    other_buckets = [
        _bucket(spark, args, *spec) for spec in getattr(args, "other_bucket", ())
    ]
    bucket = _bucket(spark, args)
    results = _results(spark, args)
    ingestion = Ingestion(
        spark, bucket, results, args.journal, other_buckets=other_buckets
    )
    if "files_per_batch" in args:
        ingestion.files_per_batch = args.files_per_batch
        ingestion.dead_letters = args.dead_letters and DeadLetters(
            spark, args.dead_letters
        )
        if isinstance(results, ConnectorTable):
            results.create()
    return ingestion


def _read_inventory(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return spark.read.parquet(args.inventory) if args.inventory else None
