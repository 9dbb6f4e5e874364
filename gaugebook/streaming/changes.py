"""Change data capture (CDC): stream a table's inserts and deletes, so that derived data stays
consistent when the table is restored, rolled back, upserted or compacted in place.

The stream reads the table's transaction log, which contains only committed versions. A version's
changes are the inserted and deleted rows it recorded or, if it recorded none, the difference
between its added and removed files. The cost therefore scales with the size of the change rather
than the size of the table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugebook.distributed.sieve import sieve
from gaugebook.folders import Folder
from gaugebook.frames import union_all
from gaugebook.sinks.batch_log import BatchLog
from gaugebook.sinks.table_log import Operation
from gaugebook.sinks.tables import DATA_FILE_COLUMN, ParquetTable, Snapshot, data_files
from gaugebook.streaming.runner import LiveTable, start

INSERT, DELETE = "insert", "delete"
VERSIONS_PER_BATCH = 16

# Table property that stores the last source version applied to a replica.
_REPLICATED_VERSION_KEY = "copied_version"
_MAX_REPEATS_PER_ARRAY = 10_000


def read_table_changes(
    table: ParquetTable, start_version: int, end_version: int
) -> DataFrame:
    """Return the rows inserted or deleted in an inclusive version range, preserving duplicates.

    Each row has its `version_no`, its `change_type` (insert or delete) and the columns of
    `end_version`. Rows that were rewritten unchanged are omitted.
    """
    end_snapshot = table.snapshot(end_version)
    changes = [_add_change_metadata(end_snapshot.scan([]), end_version)]
    for version in map(table.log.at, range(start_version, end_version + 1)):
        if version.operation in (Operation.COMPACT, Operation.MERGE):
            continue
        files = version.delta or {"gained": version.added, "lost": version.removed}
        inserts = _add_change_metadata(
            end_snapshot.scan(files["gained"]), version.number
        )
        deletes = _add_change_metadata(
            end_snapshot.scan(files["lost"]), version.number, DELETE
        )
        if files["gained"] and files["lost"]:
            possible_matches, unmatched = sieve(
                inserts, deletes, end_snapshot.schema.names
            )
            changes += [unmatched, _net(possible_matches.union(deletes))]
        else:
            changes.append(inserts if files["gained"] else deletes)
    return union_all(changes)


def follow_changes(
    table: ParquetTable,
    apply_changes: Callable[[DataFrame, int], None],
    get_applied_version: Callable[[], int | None],
    checkpoint: Folder,
    starting_version: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Call `apply_changes(changes, version)` for all changes in order, in bounded version batches.

    For exactly-once processing across restarts, `apply_changes` must commit `version` atomically
    with its output, and `get_applied_version` must return the last version committed. Without a
    `starting_version`, the first call receives the table's current rows as inserts.
    """

    def process_batch(versions: DataFrame, batch_id: int) -> None:
        latest_version = versions.agg(F.max("number")).first()[0]
        if get_applied_version() is None and starting_version is None:
            apply_changes(
                _add_change_metadata(table.read(latest_version), latest_version),
                latest_version,
            )
        applied_version = get_applied_version()
        next_version = (
            starting_version if applied_version is None else applied_version + 1
        )
        for start_version in range(
            next_version, latest_version + 1, VERSIONS_PER_BATCH
        ):
            end_version = min(start_version + VERSIONS_PER_BATCH - 1, latest_version)
            apply_changes(
                read_table_changes(table, start_version, end_version), end_version
            )

    table.adopt_files()
    return start(
        table.log.stream().writeStream.foreachBatch(process_batch), checkpoint, interval
    )


def replicate(
    table: ParquetTable,
    replica: ParquetTable,
    starting_version: int | None = None,
    interval: str | None = None,
) -> LiveTable:
    """Keep `replica` in sync with `table`. The returned `LiveTable` reads the log of all changes.

    The replica must start empty or match the version before `starting_version`. Versions are
    applied atomically, and a delete rewrites only the files that contain a matching row.
    """

    def open_change_log() -> BatchLog:
        return BatchLog(
            replica.folder / "_changes", _add_change_metadata(table.read(), 0).schema
        )

    def get_replica_version() -> int | None:
        return replica.properties.get(_REPLICATED_VERSION_KEY)

    def apply_changes(changes: DataFrame, version: int) -> None:
        change_log = open_change_log()
        _apply_changes_to_replica(
            replica, change_log.append(str(version), changes), table.snapshot(version)
        )
        change_log.compact()

    def recover_applied_version() -> int | None:
        """Replay changes logged but not applied before a stop, and return the replica's version."""
        change_log = open_change_log()
        replica_version = get_replica_version()
        if (logged_version := max(map(int, change_log.keys()), default=None)) not in (
            None,
            replica_version,
        ):
            pending = change_log.read().where(
                F.col("version_no")
                > (-1 if replica_version is None else replica_version)
            )
            _apply_changes_to_replica(replica, pending, table.snapshot(logged_version))
        return logged_version

    checkpoint = replica.folder / "_checkpoint"
    query = follow_changes(
        table,
        apply_changes,
        recover_applied_version,
        checkpoint,
        starting_version,
        interval,
    )
    return LiveTable(query, lambda: open_change_log().read())


def _apply_changes_to_replica(
    replica: ParquetTable, changes: DataFrame, source: Snapshot
) -> None:
    target = replica.snapshot()
    columns = source.schema.names
    inserts, deletes = (
        changes.where(F.col("change_type") == change_type)
        for change_type in (INSERT, DELETE)
    )
    rows, affected_files = inserts.select(columns), []
    if not deletes.isEmpty():
        row_hash = F.xxhash64(*target.schema.names).alias("row_hash")
        row_locations = target.rows.select(row_hash, DATA_FILE_COLUMN)
        affected_files = data_files(
            row_locations.join(deletes.select(row_hash).distinct(), "row_hash", "semi")
        )
        rows = target.scan(target.full_names(affected_files), source.schema).union(rows)
        possible_matches, unmatched = sieve(rows, deletes, columns)
        rows = unmatched.union(possible_matches.exceptAll(deletes.select(columns)))
    properties = {
        **source.version.properties,
        _REPLICATED_VERSION_KEY: source.version.number,
    }
    replica.patch(target, affected_files, rows, properties)


def _add_change_metadata(
    df: DataFrame, version: int, change_type: str = INSERT
) -> DataFrame:
    return df.selectExpr(
        f"{version}L AS version_no", f"'{change_type}' AS change_type", "*"
    )


def _net(changes: DataFrame) -> DataFrame:
    """Cancel out matching inserts and deletes, using a single shuffle of pre-aggregated rows."""
    sign = F.when(F.col("change_type") == INSERT, 1).otherwise(-1)
    net_counts = changes.groupBy(changes.drop("change_type").columns).agg(
        F.sum(sign).alias("_net")
    )
    # Explode duplicates in two steps to keep array sizes bounded.
    explode_chunks = (
        f"explode(sequence(1L, abs(_net), {_MAX_REPEATS_PER_ARRAY}L)) AS _first"
    )
    explode_rows = f"explode(sequence(_first, least(_first + {_MAX_REPEATS_PER_ARRAY - 1}, abs(_net))))"
    return (
        net_counts.where("_net != 0")
        .selectExpr("*", explode_chunks)
        .selectExpr(
            "*", explode_rows, f"if(_net > 0, '{INSERT}', '{DELETE}') AS change_type"
        )
        .select(changes.columns)
    )
