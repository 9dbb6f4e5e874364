"""Prevent sketch merging from becoming a straggler task."""

from pyspark.sql import DataFrame

_MAX_SKETCH_PARTITIONS = 8_192


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Cap the number of partitions without a shuffle.

    Each partition builds one sketch per group, and a single task merges a group's sketches. Without
    a cap, a hot key in a table with a million splits would require merging a million sketches.
    """
    return df.coalesce(_MAX_SKETCH_PARTITIONS)
