"""Exact percentiles per group, without sorting a large group in a single task."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.distributed.groups import apply_by_group_size
from gaugebook.distributed.joins import Salting
from gaugebook.distributed.sketches import coalesce_for_sketching

# Groups of up to this many rows are sorted in one task; larger ones are distributed across tasks.
MAX_SORT_ROWS = 100_000

# The quantile sketch for large groups has a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 10_000


class Percentile(NamedTuple):
    """A nearest-rank percentile: the value at 1-based rank ceil(q), where q = n * percent / 100.

    With `upper`, the rank is floor(q) + 1, which differs only when q is an integer.
    """

    column: str
    percent: int
    upper: bool = False

    def position(self) -> Column:
        return F.expr(f"(n * {self.percent} + {100 if self.upper else 99}) div 100")


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, Percentile],
    max_sort_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Return each group's row count `n` and percentiles. Value columns must not contain nulls."""
    columns = sorted({percentile.column for percentile in percentiles.values()})

    def aggregate_small_groups(small_df: DataFrame) -> DataFrame:
        sorted_arrays = (
            F.sort_array(F.collect_list(column)).alias(column) for column in columns
        )
        results = (
            F.element_at(percentile.column, percentile.position().cast("int")).alias(
                name
            )
            for name, percentile in percentiles.items()
        )
        return (
            small_df.groupBy(*keys)
            .agg(F.count("*").alias("n"), *sorted_arrays)
            .select(*keys, "n", *results)
        )

    def aggregate_large_groups(large_df: DataFrame, salting: Salting) -> DataFrame:
        return _large_group_percentiles(large_df, salting, percentiles, max_sort_rows)

    return apply_by_group_size(
        df.select(*keys, *columns),
        keys,
        max_sort_rows,
        aggregate_small_groups,
        aggregate_large_groups,
    )


def with_medians(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    max_sort_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Add the group's row count `n` and its median of each expression in `values` to every row.

    Expressions must be non-null and may reference earlier medians. For an even count, the median
    is the average of the two middle values.
    """

    def process_small_groups(small_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        small_df = small_df.withColumn("n", F.count("*").over(window))
        for name, value in values.items():
            small_df = small_df.withColumn(name, F.median(value).over(window))
        return small_df

    def process_large_groups(large_df: DataFrame, salting: Salting) -> DataFrame:
        percentiles = {
            "lower": Percentile("_value", 50),
            "upper": Percentile("_value", 50, upper=True),
        }
        for name, value in values.items():
            bounds = _large_group_percentiles(
                large_df.withColumn("_value", value),
                salting,
                percentiles,
                max_sort_rows,
            )
            medians = bounds.selectExpr(*keys, "n", f"lower / 2 + upper / 2 AS {name}")
            large_df = salting.join(large_df.drop("n"), medians)
        return large_df

    return apply_by_group_size(
        df, keys, max_sort_rows, process_small_groups, process_large_groups
    )


def _large_group_percentiles(
    df: DataFrame,
    salting: Salting,
    percentiles: Mapping[str, Percentile],
    min_size: int,
) -> DataFrame:
    """Compute exact percentiles of large groups in two passes.

    A quantile sketch gives tight bounds guaranteed to contain the percentile. Clamping preserves
    values within the bounds and collapses the rest onto them, leaving few distinct values to sort.
    Any valid bounds give the same result, so it is safe for a retried task to compute other ones.
    """
    keys = salting.keys
    margin = 2 / _SKETCH_ACCURACY + 2 / min_size

    def estimate_bounds(percentile: Percentile) -> Column:
        fraction = percentile.percent / 100
        probabilities = [max(0.0, fraction - margin), min(1.0, fraction + margin)]
        return F.percentile_approx(percentile.column, probabilities, _SKETCH_ACCURACY)

    bounds = (
        coalesce_for_sketching(df)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            *(
                estimate_bounds(percentiles[name]).alias(f"_{name}")
                for name in percentiles
            ),
        )
    )
    clamped = (
        F.struct(
            F.lit(name).alias("_name"),
            percentile.position().alias("_position"),
            F.expr(
                f"least(greatest({percentile.column}, _{name}[0]), _{name}[1]) AS _clamped"
            ),
        )
        for name, percentile in percentiles.items()
    )
    window = Window.partitionBy(*keys, "_name").orderBy("_clamped")
    return (
        salting.join(df.drop("n"), bounds)
        .select(*keys, "n", F.inline(F.array(*clamped)))
        .groupBy(*keys, "n", "_name", "_position", "_clamped")
        .count()
        .withColumn("_up_to", F.sum("count").over(window))
        .where("_up_to >= _position")
        .groupBy(*keys, "n")
        .agg(
            *(
                F.expr(f"min(_clamped) FILTER (WHERE _name = '{name}') AS {name}")
                for name in percentiles
            )
        )
    )
