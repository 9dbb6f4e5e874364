"""Extract specimens from the pending reports in a bucket snapshot without moving any files."""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.layout import DateMode
from gaugebook.operators import extraction
from gaugebook.sources import lab


def extract_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows from pending reports using strict day-first dates, all or nothing per file."""
    return extraction.extract_specimens(lab.read_inbox_reports(spark, data_dir))


def extract_specimens_inferred_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows from pending reports, inferring the date format of each file."""
    files = lab.read_inbox_reports(spark, data_dir)
    return extraction.extract_specimens(files, date_mode=DateMode.INFERRED)
