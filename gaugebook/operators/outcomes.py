"""Per-file outcomes, file routing and run totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.aggregates import total
from gaugebook.functions.names import base_name
from gaugebook.layout import DEFAULT_ZONES, Zones
from gaugebook.operators.validation import specimen_count


def compute_file_outcomes(reports: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `status`, `error_code`, `rows_inserted` and `extra_cols` for each validated report."""
    return reports.select(
        "source_file",
        F.expr("if(error_code IS NULL, 'processed', 'failed')").alias("status"),
        "error_code",
        specimen_count().alias("rows_inserted"),
        *extra_cols,
    )


def route_files(outcomes: DataFrame, zones: Zones = DEFAULT_ZONES) -> DataFrame:
    """Add `destination`: the file's base name under the processed or failed prefix.

    A rejected file that is already in quarantine keeps its current path.
    """
    source_file = F.col("source_file")
    return outcomes.withColumn(
        "destination",
        F.when(
            F.col("status") == "processed",
            F.concat(F.lit(zones.processed), base_name(source_file)),
        )
        .when(source_file.startswith(zones.failed), source_file)
        .otherwise(F.concat(F.lit(zones.failed), base_name(source_file))),
    )


def summarize_run(outcomes: DataFrame) -> DataFrame:
    """Count found, processed and failed files and inserted rows. Empty input gives a row of 0s."""
    return outcomes.agg(
        F.count("*").alias("found_files"),
        F.count_if(F.col("status") == "processed").alias("processed_files"),
        F.count_if(F.col("status") == "failed").alias("failed_files"),
        total("rows_inserted").alias("inserted_rows"),
    )
