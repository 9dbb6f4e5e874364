"""Publish the curated table for analysts and quarantine physically implausible rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.audits.identifiers import suggest_pellet_ids
from gaugebook.audits.plausibility import broken_rules
from gaugebook.distributed.joins import lookup_join
from gaugebook.folders import materialize_and_measure, release
from gaugebook.functions.text import normalise_code
from gaugebook.plans.maintenance import distinct_specimens
from gaugebook.sinks.tables import ParquetTable, create_scratch_table
from gaugebook.sources import lab

MANUAL_ENTRY_COLUMNS = ("pellet_id", "extrusion_id", "test_direction", "user_initials")


def curate_results(
    results: DataFrame, curated: ParquetTable, quarantine: ParquetTable
) -> DataFrame:
    """Split deduplicated specimens into two tables and return all rows with their `destination`.

    Specimens that fail a plausibility check (`broken_rules`) go to `quarantine` unchanged. The rest
    go to `curated`, with labels trimmed and upper-cased and mistyped pellet ids corrected in a
    single pass. `entered_pellet_id` preserves the original value. `curated` is published only if
    the row counts of the two tables sum to the specimen count.
    """
    validated = distinct_specimens(results).select(
        *results.drop("copies").columns,
        F.col("pellet_id").alias("entered_pellet_id"),
        broken_rules().alias("broken_rules"),
    )
    specimens, (expected_count,) = materialize_and_measure(validated, F.count("*"))
    quarantined = quarantine.replace(specimens.where("broken_rules != ''"))

    def check_row_counts(written: DataFrame) -> None:
        if written.count() + quarantined.count() != expected_count:
            raise RuntimeError(
                "the curated and quarantined rows do not add up to the specimens"
            )

    normalised = specimens.where("broken_rules = ''").withColumns(
        {name: normalise_code(name) for name in MANUAL_ENTRY_COLUMNS}
    )
    corrected = lookup_join(
        normalised, suggest_pellet_ids(results), ["pellet_id"], "left"
    ).withColumn("pellet_id", F.coalesce("suggestion", "pellet_id"))
    columns = specimens.drop("broken_rules").columns
    published = curated.replace(corrected.select(columns), check=check_row_counts)
    release(specimens)
    return published.selectExpr(
        "*", "'curated' AS destination", "'' AS broken_rules"
    ).union(quarantined.selectExpr(*columns, "'quarantine'", "broken_rules"))


def publish_curated_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write curated and quarantine scratch tables, and return one row per specimen."""
    tables = create_scratch_table(spark, "curated"), create_scratch_table(
        spark, "quarantine"
    )
    return curate_results(lab.specimen_results(spark, data_dir), *tables)
