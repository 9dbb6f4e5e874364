"""Single-pass approximate aggregations based on mergeable sketches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugebook.distributed.sketches import coalesce_for_sketching
from gaugebook.frames import aggregate_columns
from gaugebook.functions.clock import utc_month
from gaugebook.functions.numbers import finite
from gaugebook.schema import PROPERTY_COLUMNS
from gaugebook.sources import lab

_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
_DISTINCT_ID_COLUMNS = {
    "pellets": "pellet_id",
    "extrusions": "extrusion_id",
    "reports": "source_file",
}

# 2**15 registers give a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15


def estimate_percentiles(results: DataFrame, accuracy: int = 500) -> DataFrame:
    """Return approximate percentiles of each property per pellet.

    Each estimate is an observed value with a rank error of at most n / accuracy.
    """

    def percentile_aggs(name: str) -> list[Column]:
        percentiles = F.percentile_approx(name, list(_PERCENTILES.values()), accuracy)
        percentile_cols = (
            percentiles[index].alias(alias) for index, alias in enumerate(_PERCENTILES)
        )
        return [F.count(name).alias("n"), *percentile_cols]

    finite_values = coalesce_for_sketching(
        results.where("pellet_id != ''")
    ).withColumns({name: finite(name) for name in PROPERTY_COLUMNS})
    return aggregate_columns(
        finite_values, ["pellet_id"], PROPERTY_COLUMNS, percentile_aggs
    ).where("n > 0")


def approx_property_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p05, p50 and p95 of each material's properties, for its data sheet."""
    return estimate_percentiles(lab.specimen_results(spark, data_dir))


def estimate_coverage(results: DataFrame) -> DataFrame:
    """Estimate distinct pellets, extrusions and reports per load month, and extrusions to date."""
    by_month = coalesce_for_sketching(results).groupBy(
        utc_month("processed_at").alias("load_month")
    )
    monthly_sketches = by_month.agg(
        F.count("*").alias("specimens"),
        *(
            F.hll_sketch_agg(F.nullif(F.col(name), F.lit("")), _HLL_LG_CONFIG_K).alias(
                alias
            )
            for alias, name in _DISTINCT_ID_COLUMNS.items()
        ),
    )
    # An unpartitioned window is safe here because there is only one row per month.
    cumulative_sketch = F.hll_union_agg("extrusions").over(Window.orderBy("load_month"))
    return monthly_sketches.withColumn(
        "extrusions_to_date", cumulative_sketch
    ).withColumns(
        {
            name: _estimate_distinct_count(name)
            for name in (*_DISTINCT_ID_COLUMNS, "extrusions_to_date")
        }
    )


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pellets, extrusions and reports loaded each month."""
    return estimate_coverage(lab.specimen_results(spark, data_dir))


def _estimate_distinct_count(sketch_col: str) -> Column:
    # Union the sketch with itself, because the estimate of an unmerged sketch depends on row order.
    return F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col))
