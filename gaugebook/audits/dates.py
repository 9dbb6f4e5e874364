"""Audit date format inference, which parses 03/04/2025 as 4 March although the rigs mean 3 April."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.frames import compute_once
from gaugebook.functions.timestamps import parse_day_first, parse_month_first
from gaugebook.layout import DEFAULT_LAYOUT, DateMode, ReportLayout
from gaugebook.operators.conversion import parse_timestamps_inferred
from gaugebook.operators.extraction import parse_and_validate_reports
from gaugebook.operators.validation import filter_accepted
from gaugebook.sources import lab


def describe_date_forms(
    files: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the date format and an `ambiguous` flag for each report accepted in inferred mode."""
    first_value = F.col("first_value")
    colon_count = F.regexp_count(first_value, F.lit(":"))
    time_fields = F.when(
        ~F.col("date_order").isin("unknown", "none"), colon_count + F.sign(colon_count)
    )
    is_ambiguous = F.coalesce(
        parse_month_first(first_value) != parse_day_first(first_value), F.lit(False)
    )
    return filter_accepted(
        parse_and_validate_reports(files, layout, DateMode.INFERRED)
    ).select(
        "source_file",
        "first_value",
        "date_order",
        time_fields.cast("long").alias("time_fields"),
        is_ambiguous.alias("ambiguous"),
    )


def infer_report_date_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date format that would be inferred for each pending report."""
    return describe_date_forms(lab.read_inbox_reports(spark, data_dir))


def compare_date_modes(
    files: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Find strictly valid reports where inference would swap day and month or null a timestamp."""

    def abs_day_diff(record: Column) -> Column:
        strict = record["strict_times"]
        inferred = record["test_times"]
        return F.when(strict.eqNullSafe(inferred), 0).otherwise(
            F.abs(F.datediff(strict, inferred))
        )

    records = F.arrays_zip("samples", "strict_times", "test_times")
    specimens = F.filter(records, lambda record: record["samples"].isNotNull())
    return (
        filter_accepted(parse_and_validate_reports(files, layout))
        .withColumnRenamed("test_times", "strict_times")
        .transform(parse_timestamps_inferred)
        .transform(compute_once, shifts=F.transform(specimens, abs_day_diff))
        .selectExpr(
            "source_file",
            "bigint(size(shifts)) AS specimens",
            "bigint(size(filter(shifts, days -> days = 0))) AS same",
            "bigint(size(filter(shifts, days -> days > 0))) AS swapped",
            "bigint(size(filter(shifts, days -> days IS NULL))) AS lost",
            "bigint(nullif(array_max(shifts), 0)) AS max_shift_days",
        )
        .where("same < specimens")
    )


def date_mode_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending reports whose test timestamps depend on the date mode."""
    return compare_date_modes(lab.read_inbox_reports(spark, data_dir))
