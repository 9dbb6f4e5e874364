"""Move processed reports to the archive or quarantine from within Spark tasks.

No object store offers an atomic check-and-move, so a new upload can race with a move. Each move
therefore verifies the destination object, and moves it back if it is not the upload that was read.
"""

import hashlib
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.distributed.joins import lookup_join
from gaugebook.functions.names import base_name
from gaugebook.sources.bucket import (
    Bucket,
    BucketClient,
    BucketEntry,
    size_from_version,
    map_bucket_requests,
)
from gaugebook.sources.reports import repartition_files

_NAME_CHECK_SCHEMA = pa.schema({"taken": pa.bool_()})
_MOVE_RESULT_SCHEMA = pa.schema({"arrived": pa.bool_(), "move_error": pa.string()})
_NAME_CONFLICT_ERROR = "another object has the new name"


def resolve_clashes(
    routes: DataFrame,
    buckets: Sequence[Bucket],
    reserved: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add the `clash` flag and `stored_as`, the final object name of each routed file.

    Destinations keep only the base name, so they conflict when several files share it or the object
    already exists. A conflicting file goes to `clashes/<id>/<base name>` in the same zone to avoid
    an overwrite. Names `reserved` by pending moves (bucket, stored_as) also count as conflicts.
    """
    join_keys = ["bucket", "destination"]
    conflicts = (
        routes.groupBy(join_keys)
        .agg((F.count("version") > 1).alias("shared"))
        .where("shared")
    )
    if reserved is not None:
        conflicts = conflicts.union(
            reserved.select("bucket", "stored_as", F.lit(True))
        ).distinct()
    flagged = repartition_files(
        lookup_join(routes, conflicts, join_keys, "left"), tasks
    )
    checked = map_bucket_requests(
        flagged, buckets, _object_exists, ["destination"], _NAME_CHECK_SCHEMA
    )
    has_conflict = F.expr(
        "destination != source_file AND (taken OR shared IS NOT NULL)"
    )
    return _resolve_name_conflicts(checked, has_conflict).drop("shared", "taken")


def get_retry_routes(outcomes: DataFrame) -> DataFrame:
    """Return the routes of the files whose move failed.

    Each file keeps its target name, since the failed move may have left an object there, unless
    the failure was a name conflict.
    """
    failed_moves = outcomes.where("move_error IS NOT NULL")
    has_conflict = F.col("clash") | (F.col("move_error") == _NAME_CONFLICT_ERROR)
    return _resolve_name_conflicts(failed_moves, has_conflict).drop(
        "moved_to", "move_error"
    )


def archive_files(
    routes: DataFrame,
    buckets: Sequence[Bucket],
    is_replay: bool = True,
    verify: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Move each file to `stored_as` when the result is evaluated; add `moved_to` and `move_error`.

    Moves are idempotent, so tasks can be retried safely. `moved_to` is the file's destination. Both
    it and `stored_as` are null if the move failed, the object did not exist, or the file was
    re-uploaded after it was read. The new upload is left for later processing, even if it arrived
    during the move.

    An upload is identified by its `version`, or by its `sha256` on stores that move by copying and
    so assign a new version. An unreadable upload has no checksum; it matches only if the moved
    object has the same size and is also unreadable.

    Pass `verify=False` if other writers may use the target names, and `is_replay=False` if those
    names were just confirmed to be unused.
    """
    input_columns = ["source_file", "version", "sha256", "stored_as"]
    move_fn = partial(_move, is_replay=is_replay, verify=verify)
    is_moved = F.col("arrived")
    return (
        map_bucket_requests(
            repartition_files(routes, tasks),
            buckets,
            move_fn,
            input_columns,
            _MOVE_RESULT_SCHEMA,
        )
        .withColumns(
            {
                "moved_to": F.when(is_moved, F.col("destination")),
                "stored_as": F.when(is_moved, F.col("stored_as")),
            }
        )
        .drop("arrived")
    )


def _resolve_name_conflicts(routes: DataFrame, has_conflict: Column) -> DataFrame:
    name = base_name("destination")
    zone = F.left("destination", F.length("destination") - F.length(name))
    upload_key = F.concat_ws(
        "\n", "source_file", "version", F.unix_micros("processed_at")
    )
    fallback_name = F.format_string(
        "%sclashes/%.20s/%s", zone, F.sha2(upload_key, 256), name
    )
    return routes.withColumn("clash", has_conflict).withColumn(
        "stored_as",
        F.when(F.col("clash"), fallback_name).otherwise(F.col("destination")),
    )


def _object_exists(client: BucketClient | None, name: str) -> tuple[bool]:
    try:
        return (client is not None and client.stat(name).version is not None,)
    except OSError:
        return (True,)


def _move(
    client: BucketClient | None,
    name: str,
    version: str | None,
    sha256: str | None,
    new_name: str,
    is_replay: bool,
    verify: bool,
) -> tuple[bool, str | None]:
    if version is None:
        return False, None
    if client is None:
        return False, "this job was not given the file's bucket"
    is_first_attempt = not is_replay and TaskContext.get().attemptNumber() == 0
    try:
        if name != new_name and client.stat(name).version == version:
            if not is_first_attempt and _would_overwrite(client, name, new_name):
                return False, _NAME_CONFLICT_ERROR
            client.move(name, new_name)
        # Check even if nothing was moved: an earlier attempt may have stopped before verifying.
        if (moved := client.stat(new_name)).version is None:
            return False, None
        if (
            verify
            and name != new_name
            and not _matches_upload(client, moved, version, sha256)
        ):
            _restore_upload(client, moved, name)
            return False, None
        return True, None
    except OSError as error:
        return False, str(error)


def _would_overwrite(client: BucketClient, name: str, new_name: str) -> bool:
    """Return whether `new_name` exists with different content from `name`.

    Identical content is treated as the file's own copy, left by an interrupted move.
    """
    return client.stat(new_name).version is not None and client.read(
        new_name
    ) != client.read(name)


def _matches_upload(
    client: BucketClient, moved: BucketEntry, version: str, sha256: str | None
) -> bool:
    if moved.version == version:
        return True
    if size_from_version(moved.version) != size_from_version(version):
        return False
    try:
        return hashlib.sha256(client.read(moved.name)).hexdigest() == sha256
    except OSError:
        if sha256 is not None:
            raise
        return True


def _restore_upload(client: BucketClient, moved: BucketEntry, name: str) -> None:
    """Move an unprocessed upload back to `name`, or to a fallback path if a newer one is there."""
    if _would_overwrite(client, moved.name, name):
        upload_id = hashlib.sha256(moved.version.encode()).hexdigest()[:20]
        name = f"{name}.overtaken/{upload_id}/{name.rpartition('/')[2]}"
    client.move(moved.name, name)
