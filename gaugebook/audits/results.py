"""Audit the completeness, plausibility and timeliness of the results table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugebook.distributed.quantiles import Percentile, exact_percentiles
from gaugebook.folders import materialize
from gaugebook.frames import named_struct, union_all
from gaugebook.functions.aggregates import total
from gaugebook.functions.clock import (
    MICROS_PER_SECOND,
    floor_div,
    rig_micros,
    utc_month,
)
from gaugebook.functions.numbers import finite
from gaugebook.schema import LOAD_KEY, MEASUREMENT_COLUMNS, REPORT_COLUMNS, TEXT_COLUMNS
from gaugebook.sources import lab

# Sample numbers are grouped into progressively larger blocks by dropping this many low bits.
_BLOCK_BITS = (21, 42)


def profile_columns(results: DataFrame) -> DataFrame:
    """Compute missing and distinct counts per load month and column, plus measurement ranges."""
    integer_columns = {
        "sample": F.col("sample"),
        "timestamp_start": rig_micros("timestamp_start"),
    }

    def to_value_struct(index: int, name: str) -> Column:
        return named_struct(
            column=F.lit(index),
            number=F.expr(name if name in MEASUREMENT_COLUMNS else "double(NULL)"),
            text=F.expr(
                f"nullif({name}, '')" if name in TEXT_COLUMNS else "string(NULL)"
            ),
            integer=integer_columns.get(name, F.expr("bigint(NULL)")),
        )

    def count_rows_if(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    values = F.array(
        *(to_value_struct(index, name) for index, name in enumerate(REPORT_COLUMNS))
    )
    is_missing = F.expr("number IS NULL AND text IS NULL AND integer IS NULL")
    is_measurement = F.col("column_name").isin(*MEASUREMENT_COLUMNS)
    return (
        results.withColumn("load_month", utc_month("processed_at"))
        .select("load_month", F.inline(values))
        .groupBy("load_month", "column", "number", "text", "integer")
        .count()
        .withColumn("column_name", F.get(F.lit(list(REPORT_COLUMNS)), "column"))
        .groupBy("load_month", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_if(is_missing).alias("missing"),
            F.count_if(~is_missing).alias("distinct_values"),
            F.when(
                is_measurement, count_rows_if(F.abs("number") >= float("inf"))
            ).alias("non_finite"),
            F.when(is_measurement, count_rows_if(finite("number") <= 0)).alias(
                "not_positive"
            ),
            F.min(finite("number")).alias("min_value"),
            F.max(finite("number")).alias("max_value"),
        )
    )


def profile_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each report column's completeness and range, since ingestion has no range checks."""
    return profile_columns(lab.specimen_results(spark, data_dir))


def find_sample_gaps(results: DataFrame) -> DataFrame:
    """Return the ranges of sample numbers missing between the first and last sample of each load.

    Gaps are found first between consecutive runs within each block of numbers, then between the
    ranges the blocks cover. This limits window partitions to a few million rows for any load size.
    """
    ranges = materialize(_find_consecutive_runs(results))
    gaps = []
    for block_id in (*(F.shiftright("low", bits) for bits in _BLOCK_BITS), F.lit(0)):
        block_ranges = ranges.withColumn("block", block_id)
        prev_high = F.lag("high").over(
            Window.partitionBy(*LOAD_KEY, "block").orderBy("low")
        )
        gaps.append(
            block_ranges.withColumn("gap_from", prev_high + 1).where("gap_from < low")
        )
        ranges = block_ranges.groupBy(*LOAD_KEY, "block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return union_all(gaps).selectExpr(*LOAD_KEY, "gap_from", "low - 1 AS gap_to")


def _find_consecutive_runs(results: DataFrame) -> DataFrame:
    """Return each load's consecutive sample runs (`low` to `high`) within each 64-bit bitmap."""

    def build_boundaries_sql(shift_func: str) -> str:
        boundary_mask = f"present & ~{shift_func}(present, 1)"
        return f"filter(sequence(least, greatest), x -> getbit({boundary_mask}, int(x & 63)) = 1)"

    runs_sql = f"arrays_zip({build_boundaries_sql('shiftleft')}, {build_boundaries_sql('shiftrightunsigned')})"
    return (
        results.groupBy(*LOAD_KEY, F.shiftright("sample", 6))
        .agg(
            F.expr("bit_or(shiftleft(1L, int(sample & 63)))").alias("present"),
            F.min("sample").alias("least"),
            F.max("sample").alias("greatest"),
        )
        .selectExpr(*LOAD_KEY, f"inline({runs_sql}) AS (low, high)")
    )


def sample_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in each load's sample numbers, which suggest deleted or dropped specimens."""
    return find_sample_gaps(lab.specimen_results(spark, data_dir))


def sample_specimens(
    results: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a simple random sample of distinct (source_file, sample) per pellet, with weights.

    The specimens with the smallest seeded hashes are selected, so input order does not matter.
    """
    specimens = (
        results.where("pellet_id != ''")
        .select("pellet_id", "source_file", "sample")
        .distinct()
    )
    population_sizes = specimens.groupBy("pellet_id").agg(
        F.count("*").alias("population")
    )
    # Spark applies the sample size limit within each task before shuffling by pellet.
    hash_window = Window.partitionBy("pellet_id").orderBy(
        "luck", "source_file", "sample"
    )
    return (
        specimens.withColumn("luck", F.xxhash64(F.lit(seed), *specimens.columns))
        .withColumn("draw_no", F.row_number().over(hash_window))
        .where(F.col("draw_no") <= sample_size)
        .join(population_sizes, "pellet_id")
        .selectExpr(
            "pellet_id",
            "bigint(draw_no) AS draw_no",
            "source_file",
            "sample",
            "population",
            f"population / least(population, {sample_size}) AS weight",
        )
    )


def audit_specimen_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five specimens per material for manual checks against the original reports."""
    return sample_specimens(lab.specimen_results(spark, data_dir))


def measure_load_delays(results: DataFrame) -> DataFrame:
    """Summarize by month the seconds from a file's last test (treated as UTC) to its first load.

    Files with no test timestamp or a negative delay are counted separately and excluded from the
    percentiles.
    """
    delay = floor_div(
        F.unix_micros("processed_at") - rig_micros("last_pull"), MICROS_PER_SECOND
    )
    file_delays = materialize(
        results.groupBy(*LOAD_KEY)
        .agg(F.max("timestamp_start").alias("last_pull"))
        .groupBy("source_file")
        .agg(
            F.min("processed_at").alias("processed_at"),
            F.min_by("last_pull", "processed_at").alias("last_pull"),
        )
        .select(utc_month("processed_at").alias("load_month"), delay.alias("delay"))
    )
    monthly_counts = file_delays.groupBy("load_month").agg(
        F.count("*").alias("files"),
        F.expr("count_if(delay IS NULL)").alias("undated"),
        F.expr("count_if(delay < 0)").alias("negative"),
    )
    percentile_specs = {
        "median_seconds": Percentile("delay", 50),
        "p95_seconds": Percentile("delay", 95),
        "max_seconds": Percentile("delay", 100),
    }
    percentiles = exact_percentiles(
        file_delays.where("delay >= 0"), ["load_month"], percentile_specs
    )
    return monthly_counts.join(percentiles.drop("n"), "load_month", "left")


def test_to_load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly statistics on the latency from a file's last test to its first load."""
    return measure_load_delays(lab.specimen_results(spark, data_dir))
