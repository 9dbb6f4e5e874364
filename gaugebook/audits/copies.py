"""Detect reports with duplicate content, colliding names or overlapping specimens."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.distributed.components import connected_components
from gaugebook.distributed.joins import salted_join
from gaugebook.folders import materialize
from gaugebook.functions.names import base_name, is_report
from gaugebook.functions.numbers import all_finite
from gaugebook.layout import DEFAULT_ZONES
from gaugebook.sources import lab

# Measurements that two different specimens are very unlikely to share. Test timestamps are excluded
# because some were parsed in the wrong date mode.
_MEASUREMENT_COLUMNS = ("youngs_modulus_mpa", "max_stress_mpa", "break_pct")
_FINGERPRINT_COLUMNS = (*_MEASUREMENT_COLUMNS, "sample", "extrusion_id")


def find_duplicate_objects(objects: DataFrame) -> DataFrame:
    """Return non-empty objects with duplicate content, with the earliest copy as `original`.

    Contents are read once and never shuffled; they are compared by size and SHA-256.
    """
    content_keys = ["sha256", "size_bytes"]
    digests = materialize(
        objects.selectExpr(
            "name",
            "updated_at",
            "unhex(sha2(content, 256)) AS sha256",
            "bigint(octet_length(content)) AS size_bytes",
        ).where("size_bytes > 0")
    )
    groups = digests.groupBy(*content_keys).agg(
        F.expr("min(struct(updated_at, name)).name").alias("original"),
        F.count("*").alias("copies"),
    )
    duplicates = salted_join(digests, groups.where("copies > 1"), content_keys)
    return duplicates.select("name", "original", "copies", "size_bytes")


def duplicate_report_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return identical reports stored under different names, which would be loaded twice."""
    objects = lab.bucket_objects(spark, data_dir)
    return find_duplicate_objects(
        objects.where(is_report(F.col("name"), DEFAULT_ZONES))
    )


def find_base_name_collisions(results: DataFrame) -> DataFrame:
    """Return base names shared by more than one loaded file.

    If the archive overwrites on collision, only the last file loaded (`survivor`) remains.
    `orphaned_rows` counts the other files' rows, which can no longer be traced to their report.
    """
    latest_load_sql = "max(struct(loaded_at, source_file, row_count))"
    return (
        results.groupBy("source_file")
        .agg(F.max("processed_at").alias("loaded_at"), F.count("*").alias("row_count"))
        .groupBy(base_name("source_file").alias("base_name"))
        .agg(
            F.count("*").alias("source_files"),
            F.expr(f"{latest_load_sql}.source_file").alias("survivor"),
            F.expr(f"sum(row_count) - {latest_load_sql}.row_count").alias(
                "orphaned_rows"
            ),
        )
        .where("source_files > 1")
    )


def archive_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded reports whose source files overwrote each other in the archive."""
    return find_base_name_collisions(lab.specimen_results(spark, data_dir))


def group_overlapping_reports(results: DataFrame) -> DataFrame:
    """Return the group id (smallest file name) and group size for each file sharing a specimen."""
    fingerprints = results.where(all_finite(*_MEASUREMENT_COLUMNS)).select(
        *_FINGERPRINT_COLUMNS, "source_file"
    )
    shared_fingerprints = (
        fingerprints.groupBy(*_FINGERPRINT_COLUMNS)
        .agg(
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
        .where("first_file != last_file")
    )
    # An edge from each file to the specimen's first file gives the same components as all pairs.
    edges = salted_join(
        fingerprints, shared_fingerprints, _FINGERPRINT_COLUMNS
    ).selectExpr("source_file AS a", "first_file AS b")
    components = connected_components(edges).toDF("source_file", "group_id")
    group_sizes = components.groupBy("group_id").agg(F.count("*").alias("group_files"))
    return salted_join(components, group_sizes, ["group_id"])


def overlapping_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reports that share specimens, directly or transitively."""
    return group_overlapping_reports(lab.specimen_results(spark, data_dir))
