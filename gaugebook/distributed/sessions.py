"""Sessionize events by key, without shuffling all of a key's events to a single task."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from gaugebook.distributed.joins import salted_join
from gaugebook.functions.clock import floor_div, micros


def group_by_session(
    events: DataFrame, keys: Sequence[str], time_micros: Column, gap: timedelta
) -> GroupedData:
    """Group events by `keys` and `session`. Inactivity longer than `gap` starts a new session.

    Events are assigned to time buckets of width `gap`, so all events in a bucket share a session.
    Only the buckets are sorted, and their number is bounded by the time range, not the event count.
    """
    bucketed = events.withColumn("_slot", floor_div(time_micros, micros(gap)))
    window = Window.partitionBy(*keys).orderBy("_slot")
    is_same_session = F.col("_first") - F.lag("_last").over(window) <= micros(gap)
    sessions = (
        bucketed.groupBy(*keys, "_slot")
        .agg(F.min(time_micros).alias("_first"), F.max(time_micros).alias("_last"))
        .withColumn("_opens", F.when(is_same_session, 0).otherwise(1))
        .select(*keys, "_slot", F.sum("_opens").over(window).alias("session"))
    )
    return salted_join(bucketed, sessions, [*keys, "_slot"]).groupBy(*keys, "session")
