"""Process groups that fit in one task separately from the few oversized ones."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.distributed.joins import Salting
from gaugebook.folders import materialize


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    small: Callable[[DataFrame], DataFrame],
    large: Callable[[DataFrame, Salting], DataFrame],
) -> DataFrame:
    """Apply `small` to groups with at most `max_rows` rows, and `large` to all others.

    `small` can safely hold a whole group in a window or an array, which needs a single shuffle.
    Both functions must give the same exact result, so the threshold only bounds task memory. The
    plan is the same with or without large groups; if there are none, Spark prunes that branch at
    runtime.
    """
    large_groups = materialize(
        df.groupBy(*keys).count().where(F.col("count") > max_rows)
    )
    salting = Salting.from_counts(large_groups, keys, "count")
    return small(salting.join(df, large_groups, "left_anti")).unionByName(
        large(salting.join(df, large_groups, "left_semi"), salting)
    )
