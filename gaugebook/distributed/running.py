"""Running aggregates that avoid sorting a whole group in a single task, as a window would."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.folders import materialize


def with_ordered_id(df: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """Add `name`: a long ID, increasing by `order` (no ties) and consecutive within a partition."""
    return df.orderBy(*order).withColumn(name, F.monotonically_increasing_id())


def with_running_aggregate(
    df: DataFrame,
    name: str,
    aggregate: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str] = (),
    order: Sequence[Column | str],
) -> DataFrame:
    """Add `name`: the `aggregate` of `value` over preceding rows with the same keys, or null.

    `aggregate` is `F.sum`, `F.min` or `F.max`, and `order` must have no ties within a key. Rows are
    range-partitioned about evenly, regardless of key skew. Each partition is scanned independently,
    starting from a carry-in row that holds the aggregate of all preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    ).withColumn(name, value)

    def aggregate_preceding(
        partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return aggregate(name).over(window.rowsBetween(Window.unboundedPreceding, -1))

    # This window processes at most one row per range partition.
    carry_in = (
        partitioned.groupBy(*keys, "_range")
        .agg(aggregate(name).alias(name))
        .withColumn(name, aggregate_preceding(keys, ["_range"]))
        .dropna(subset=name)
    )
    return (
        partitioned.withColumn("_is_row", F.lit(True))
        .unionByName(
            carry_in.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
        )
        .withColumn(name, aggregate_preceding([*keys, "_range"], ["_is_row", *order]))
        .where("_is_row")
        .drop("_range", "_is_row")
    )


def as_of_join(
    df: DataFrame,
    time_col: str,
    events: DataFrame,
    event_time_col: str,
    *,
    keys: Sequence[str],
) -> DataFrame:
    """Add the latest `event_time_col` at or before each row's `time_col` for its keys, or null.

    This as-of join never generates row-event pairs, so a key may have many rows and many events.
    """
    event_times = events.select(*keys, F.col(event_time_col).alias(time_col)).distinct()
    timeline = df.withColumn("_asks", F.lit(True)).unionByName(
        event_times.withColumn("_asks", F.lit(False)), allowMissingColumns=True
    )
    # Tied rows do not contribute to the maximum, so their order does not matter.
    event_time = F.when(~F.col("_asks"), F.col(time_col))
    latest = with_running_aggregate(
        timeline,
        event_time_col,
        F.max,
        event_time,
        keys=keys,
        order=[time_col, "_asks"],
    )
    return latest.where("_asks").drop("_asks")
