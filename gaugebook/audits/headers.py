"""Detect header drift. Matching is exact, so a small rig template change silently nulls a column."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.functions.text import normalise_header
from gaugebook.layout import DEFAULT_LAYOUT, ReportLayout
from gaugebook.operators.parsing import read_records
from gaugebook.operators.validation import filter_well_formed
from gaugebook.schema import TEXT_COLUMNS
from gaugebook.sources import lab


def find_header_issues(
    files: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the missing, duplicate and unknown headers in each well-formed file.

    `column_name` is the report column whose header matches when case and whitespace are ignored.
    """
    expected = F.lit(list(layout.headers.values()))
    required = [layout.headers[name] for name in ("sample", *TEXT_COLUMNS)]

    def is_duplicate(header_text: Column) -> Column:
        return F.size("header") - F.size(F.array_remove("header", header_text)) > 1

    flagged_headers = F.concat(
        F.array_except("header", expected),
        F.array_except(expected, "header"),
        F.filter(expected, is_duplicate),
    )
    header_text = F.col("text")
    issue = (
        F.when(~F.array_contains(expected, header_text), "unknown")
        .when(F.array_contains("header", header_text), "repeated")
        .when(header_text.isin(required), "missing_required")
        .otherwise("missing_optional")
    )
    normalised_expected = F.array(
        *(normalise_header(F.lit(header)) for header in layout.headers.values())
    )
    position = F.array_position(
        normalised_expected, normalise_header(header_text)
    ).cast("int")
    return (
        filter_well_formed(read_records(files, layout), layout)
        .select("source_file", "header", F.explode(flagged_headers).alias("text"))
        .select(
            "source_file",
            header_text.alias("header"),
            issue.alias("issue"),
            F.get(F.lit(list(layout.headers)), position - 1).alias("column_name"),
        )
    )


def map_report_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns in pending reports that would be ignored or left null."""
    return find_header_issues(lab.read_inbox_reports(spark, data_dir))


def catalogue_layouts(
    files: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each distinct header row in well-formed files, with its first and last seen times."""
    known_headers = F.array_intersect("header", F.lit(list(layout.headers.values())))
    return (
        filter_well_formed(read_records(files, layout), layout)
        .groupBy("header")
        .agg(
            F.min("source_file").alias("first_file"),
            F.array_join("header", "|").alias("layout"),
            F.size("header").cast("long").alias("column_count"),
            F.size(known_headers).cast("long").alias("known_headers"),
            F.count("*").alias("files"),
            F.min("updated_at").alias("first_seen"),
            F.max("updated_at").alias("last_seen"),
        )
        .drop("header")
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header layouts across the bucket to detect changes in the export template."""
    return catalogue_layouts(lab.read_all_reports(spark, data_dir))
