"""Audit the report records, cells and footers that extraction silently drops."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.frames import compute_once, named_struct
from gaugebook.functions.numbers import all_finite, is_number, to_number
from gaugebook.functions.text import is_blank
from gaugebook.layout import DEFAULT_LAYOUT, ReportLayout
from gaugebook.operators.extraction import (
    parse_and_validate_reports,
    explode_specimen_cells,
)
from gaugebook.operators.parsing import get_cell, is_footer_label, read_records
from gaugebook.operators.validation import filter_accepted, filter_well_formed
from gaugebook.schema import MEASUREMENT_COLUMNS, PROPERTY_COLUMNS
from gaugebook.sources import lab

# SQL for each footer statistic, given a report's finite `readings` of one property, their count
# `n` and their `mean`.
_FOOTER_STATISTICS = {
    "mean": "mean",
    "sd": "sqrt(try_divide(aggregate(readings, 0D, (acc, x) -> acc + pow(x - mean, 2)), n - 1))",
    "min": "array_min(readings)",
    "max": "array_max(readings)",
}


def list_cells(files: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Return one row per raw cell below each well-formed file's header, padding short records."""
    return (
        _explode_records(files, layout)
        .select(
            "source_file",
            "row_no",
            "record",
            F.posexplode("header").alias("index", "header"),
        )
        .selectExpr(
            "source_file",
            "row_no",
            "bigint(index + 1) AS column_no",
            "header",
            "coalesce(get(record, index), '') AS cell",
        )
    )


def parse_report_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse inbox reports into one table of text cells, including unknown columns and footers."""
    return list_cells(lab.read_inbox_reports(spark, data_dir))


def classify_records(
    files: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Assign a `role` to every record in the well-formed files that have a sample column.

    Records above the footer are `specimen`, `blank` or `no_sample`. Records from the first footer
    row onward are `footer`, `lost_specimen` or `trailer`.
    """
    sample_cell = F.col("sample_cell")
    body_role = (
        F.when(is_number(sample_cell), "specimen")
        .when(F.forall("record", is_blank), "blank")
        .otherwise("no_sample")
    )
    footer_role = (
        F.when(is_footer_label(sample_cell, layout.footer_labels), "footer")
        .when(is_number(sample_cell), "lost_specimen")
        .otherwise("trailer")
    )
    role = F.when(F.expr("footer_pos = 0 OR row_no < footer_pos"), body_role).otherwise(
        footer_role
    )
    return (
        _explode_records(files, layout)
        .where("positions.sample > 0")
        .withColumn(
            "sample_cell", F.coalesce(get_cell(F.col("record"), "sample"), F.lit(""))
        )
        .select("source_file", "row_no", "sample_cell", role.alias("role"))
    )


def classify_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the records of inbox reports to show which ones ingestion keeps or drops."""
    return classify_records(lab.read_inbox_reports(spark, data_dir))


def count_coerced_nulls(
    files: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Count the non-blank measurement values of accepted specimens that are coerced to null."""
    return (
        explode_specimen_cells(parse_and_validate_reports(files, layout))
        .unpivot("source_file", list(MEASUREMENT_COLUMNS), "column_name", "cell")
        .where((F.col("cell") != "") & ~is_number(F.col("cell")))
        .groupBy("column_name", "cell")
        .agg(
            F.count("*").alias("cells"),
            F.count_distinct("source_file").alias("files"),
            F.min("source_file").alias("first_file"),
        )
    )


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurement values in inbox reports that are coerced to null, with counts."""
    return count_coerced_nulls(lab.read_inbox_reports(spark, data_dir))


def compare_footers(
    files: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT, tolerance: float = 0.006
) -> DataFrame:
    """Return footer statistics of accepted reports that differ from the recomputed values.

    The default `tolerance` allows for footers rounded to two decimals. No shuffle is required.
    """

    def parse_reading(record: Column) -> Column:
        return to_number(F.get(record, F.col("position") - 1))

    def get_footer_record(label: str) -> Column:
        footer = F.expr("slice(records, int(footer_pos), size(records))")
        return F.get(
            F.filter(
                footer,
                lambda record: is_footer_label(get_cell(record, "sample"), (label,)),
            ),
            0,
        )

    stack_args = ", ".join(f"'{name}', positions.{name}" for name in PROPERTY_COLUMNS)
    readings = F.filter(
        F.transform("specimens", parse_reading), lambda x: F.abs(x) < float("inf")
    )
    comparisons = (
        named_struct(
            statistic=F.lit(label),
            reported=parse_reading(F.col(f"footer.{label}")),
            computed=F.expr(statistic_sql),
        )
        for label, statistic_sql in _FOOTER_STATISTICS.items()
    )
    return (
        filter_accepted(parse_and_validate_reports(files, layout))
        .transform(
            compute_once,
            specimens=F.expr(
                "filter(body, (record, index) -> samples[index] IS NOT NULL)"
            ),
            footer=named_struct(
                **{label: get_footer_record(label) for label in _FOOTER_STATISTICS}
            ),
        )
        .selectExpr(
            "*",
            f"stack({len(PROPERTY_COLUMNS)}, {stack_args}) AS (column_name, position)",
        )
        .transform(compute_once, readings=readings)
        .withColumn("n", F.size("readings").cast("long"))
        .where("n > 0")
        .withColumn("mean", F.expr("aggregate(readings, 0D, (acc, x) -> acc + x) / n"))
        .select("source_file", "column_name", F.inline(F.array(*comparisons)), "n")
        .where(
            all_finite("reported") & (F.expr("abs(reported - computed)") > tolerance)
        )
    )


def verify_footer_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale footers in inbox reports, which suggest manually edited or deleted specimens."""
    return compare_footers(lab.read_inbox_reports(spark, data_dir))


def _explode_records(files: DataFrame, layout: ReportLayout) -> DataFrame:
    return (
        filter_well_formed(read_records(files, layout), layout)
        .select("*", F.posexplode("records").alias("row_no", "record"))
        .withColumn("row_no", F.expr("bigint(row_no + 1)"))
    )
