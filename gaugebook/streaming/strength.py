"""Streaming monitors for material strength."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.analytics.specimens import MATERIAL_KEYS, STRENGTH_COLUMN, strengths
from gaugebook.distributed.joins import Salting, lookup_join
from gaugebook.folders import Folder, materialize, release, create_scratch_folder
from gaugebook.functions.aggregates import summary
from gaugebook.functions.numbers import finite
from gaugebook.layout import DEFAULT_LAYOUT, ReportLayout
from gaugebook.operators.extraction import parse_and_validate_reports, specimen_rows
from gaugebook.sinks.keyed import KeyedTable
from gaugebook.sinks.parts import PartStore
from gaugebook.sinks.tables import ParquetTable
from gaugebook.sources import lab
from gaugebook.streaming.changes import DELETE, follow_changes
from gaugebook.streaming.runner import LiveTable, start_upsert_stream, start

# SQL expressions that merge two sets of summary statistics (Chan, Golub and LeVeque, 1979).
_MERGE_EXPRESSIONS = {
    "specimens": "old.specimens + new.specimens",
    "last_test": "greatest(old.last_test, new.last_test)",
    "n": "old.n + new.n",
    "mean": """CASE WHEN old.n = 0 THEN new.mean WHEN new.n = 0 THEN old.mean
        ELSE old.mean + (new.mean - old.mean) * (new.n / (old.n + new.n)) END""",
    "sd": """CASE WHEN old.n = 0 THEN new.sd WHEN new.n = 0 THEN old.sd ELSE sqrt((
        (old.n - 1) * pow(nvl(old.sd, 0), 2) + (new.n - 1) * pow(nvl(new.sd, 0), 2)
        + pow(new.mean - old.mean, 2) * old.n * (new.n / (old.n + new.n))
    ) / (old.n + new.n - 1)) END""",
    "min_value": "least(old.min_value, new.min_value)",
    "max_value": "greatest(old.max_value, new.max_value)",
}


def track_pellet_statistics(
    rows: DataFrame, path: str, interval: str | None = None
) -> LiveTable:
    """Maintain strength statistics per pellet from an append-only stream of result rows."""
    return start_upsert_stream(
        _aggregate_pellet_statistics(rows), ["pellet_id"], path, interval
    )


def track_pellet_statistics_from_changes(
    results: ParquetTable, path: str, interval: str | None = None
) -> LiveTable:
    """Like `track_pellet_statistics`, for a results table that is also modified in place.

    Inserts are merged into the stored statistics. A minimum cannot be updated incrementally after
    a delete, so pellets with deleted rows are recomputed from the table as of that version.
    """
    schema = _aggregate_pellet_statistics(results.read()).schema
    stats_table = KeyedTable(results.folder.spark, path, ["pellet_id"], schema)

    def apply_changes(changes: DataFrame, version: int) -> None:
        has_deletes = F.bool_or(F.col("change_type") == DELETE).alias("stale")
        batch_stats = materialize(_aggregate_pellet_statistics(changes, has_deletes))
        updated_stats = _merge_statistics(
            stats_table.read(), batch_stats.where("NOT stale").drop("stale")
        )
        if not (
            stale_pellets := batch_stats.where("stale").select("pellet_id")
        ).isEmpty():
            rows = lookup_join(
                results.read(version), stale_pellets, ["pellet_id"], "left_semi"
            )
            recomputed = stale_pellets.join(
                _aggregate_pellet_statistics(rows), "pellet_id", "left"
            )
            updated_stats = updated_stats.unionByName(
                recomputed.fillna(0, ["specimens", "n"])
            )
        stats_table.upsert(updated_stats, version)
        release(batch_stats)

    checkpoint = Folder(results.folder.spark, path) / "_checkpoint"
    query = follow_changes(
        results, apply_changes, stats_table.last_batch, checkpoint, interval=interval
    )
    return LiveTable(query, lambda: stats_table.read().where("specimens > 0"))


def stream_pellet_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full results table and return the strength statistics of each pellet."""
    rows = lab.stream_table(spark, data_dir, "specimen_results")
    return track_pellet_statistics(
        rows, create_scratch_folder(spark, "pellets").path
    ).wait()


def raise_strength_alerts(
    files: DataFrame,
    results: DataFrame,
    path: str,
    interval: str | None = None,
    layout: ReportLayout = DEFAULT_LAYOUT,
    z_threshold: float = 3.0,
) -> LiveTable:
    """Append an alert for each specimen in a file stream whose |z-score| exceeds `z_threshold`.

    Baselines for each pellet and direction with at least ten values are computed from `results` on
    the first start and persisted, so alerts do not depend on when the job was restarted.
    """
    spark = files.sparkSession
    output_dir = Folder(spark, path)
    history = strengths(results, "pellet_id")
    baseline_store = PartStore(output_dir / "baseline")
    if not baseline_store.paths():
        baselines = history.groupBy(*MATERIAL_KEYS).agg(*summary(STRENGTH_COLUMN))
        baseline_store.write("strength", baselines.where("n >= 10 AND sd > 0"))

    incoming = strengths(
        specimen_rows(parse_and_validate_reports(files, layout)), "pellet_id"
    )
    # A stream's skew cannot be measured up front, so detect hot keys from the historical data.
    alerts = (
        Salting.measure(history, MATERIAL_KEYS)
        .join(
            incoming.select("source_file", "sample", *MATERIAL_KEYS, STRENGTH_COLUMN),
            baseline_store.read(),
        )
        .selectExpr(
            "source_file",
            "sample",
            *MATERIAL_KEYS,
            STRENGTH_COLUMN,
            "mean AS baseline_mean",
            f"({STRENGTH_COLUMN} - mean) / sd AS z_score",
        )
        .where(F.abs("z_score") > z_threshold)
    )
    alerts_path = (output_dir / "alerts").path
    writer = alerts.writeStream.format("parquet").option("path", alerts_path)
    query = start(writer, output_dir / "_checkpoint", interval)
    return LiveTable(
        query, lambda: spark.read.schema(alerts.schema).parquet(alerts_path)
    )


def stream_strength_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bucket snapshot and return pending specimens with outlier strength values."""
    files = lab.read_inbox_reports(spark, data_dir, streaming=True)
    results = lab.specimen_results(spark, data_dir)
    return raise_strength_alerts(
        files, results, create_scratch_folder(spark, "alerts").path
    ).wait()


def _aggregate_pellet_statistics(rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    return (
        rows.where("pellet_id != ''")
        .withColumn(STRENGTH_COLUMN, finite(STRENGTH_COLUMN))
        .groupBy("pellet_id")
        .agg(
            F.count("*").alias("specimens"),
            F.max("timestamp_start").alias("last_test"),
            *summary(STRENGTH_COLUMN),
            *extra_aggs,
        )
    )


def _merge_statistics(stored_stats: DataFrame, batch_stats: DataFrame) -> DataFrame:
    old, new = (
        df.select("pellet_id", F.struct(*_MERGE_EXPRESSIONS).alias(name))
        for name, df in (("old", stored_stats), ("new", batch_stats))
    )
    merge_exprs = (
        f"if(old IS NULL, new.{name}, {sql}) AS {name}"
        for name, sql in _MERGE_EXPRESSIONS.items()
    )
    return new.join(old, "pellet_id", "left").selectExpr("pellet_id", *merge_exprs)
