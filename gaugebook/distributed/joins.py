"""Salted joins that attach per-group data to rows without sending a hot key to a single task."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.distributed.sketches import coalesce_for_sketching
from gaugebook.frames import join_null_safe
from gaugebook.session import get_parallelism

# A key is salted when its row count exceeds this fraction of the average rows per task.
_HOT_KEY_TASK_FRACTION = 0.25

# The sketch tracks this many keys and reports the most frequent. Adaptive query execution (AQE)
# handles any remaining skew.
_MAX_TRACKED_KEYS = 2_000
_MAX_REPORTED_KEYS = 64


@dataclass(frozen=True)
class Salting:
    """The join keys and the number of salt buckets for each hot key, indexed by key hash."""

    keys: tuple[str, ...]
    pieces: dict[int, int]

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> Salting:
        """Detect hot keys in one pass over the key columns, using a fixed-size sketch."""
        top_keys = F.expr(
            f"approx_top_k({_hash(keys)}, {_MAX_REPORTED_KEYS}, {_MAX_TRACKED_KEYS})"
        )
        row_count, key_counts = (
            coalesce_for_sketching(df).agg(F.count("*"), top_keys).first()
        )
        return cls._splitting(
            keys, key_counts, row_count / get_parallelism(df.sparkSession)
        )

    @classmethod
    def from_counts(
        cls, groups: DataFrame, keys: Sequence[str], count_col: str
    ) -> Salting:
        """Detect hot keys from materialized `groups`, whose row counts are in `count_col`."""
        sorted_counts = groups.select(F.expr(_hash(keys)), count_col).orderBy(
            F.desc(count_col)
        )
        top_keys = sorted_counts.take(_MAX_REPORTED_KEYS)
        row_count = sum(count for _, count in top_keys)
        if len(top_keys) == _MAX_REPORTED_KEYS:
            row_count = groups.agg(F.sum(count_col)).first()[0]
        return cls._splitting(
            keys, top_keys, row_count / get_parallelism(groups.sparkSession)
        )

    @classmethod
    def _splitting(
        cls,
        keys: Sequence[str],
        key_counts: Iterable[tuple[int, int]],
        rows_per_task: float,
    ) -> Salting:
        bucket_size = max(1.0, _HOT_KEY_TASK_FRACTION * rows_per_task)
        buckets_by_key = {
            key: math.ceil(count / bucket_size)
            for key, count in key_counts
            if count > bucket_size
        }
        return cls(tuple(keys), buckets_by_key)

    def join(self, df: DataFrame, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to `facts` on the keys, using null-safe equality to match grouping semantics.

        `how` is inner, left, left_semi or left_anti. Only the `facts` rows of hot keys are
        replicated. The salt is derived from the input partition ID, so duplicate rows are spread
        too and task retries are deterministic. Because the salt gives each side its own shuffle,
        AQE can still broadcast `facts` if it turns out to be small, or split a skewed partition.
        """
        num_buckets = self._pieces()
        left = df.withColumn("_salt", F.spark_partition_id() % num_buckets)
        right = facts.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return join_null_safe(left, right, [*self.keys, "_salt"], how).drop("_salt")

    def _pieces(self) -> Column:
        # A no-op entry prevents the salt from being constant-folded when there are no hot keys.
        entries = ", ".join(
            f"{key}L, {count}" for key, count in (self.pieces or {0: 1}).items()
        )
        return F.expr(
            f"coalesce(try_element_at(map({entries}), {_hash(self.keys)}), 1)"
        )


def salted_join(
    df: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect and salt the hot keys of `df`, then join it to `facts`, which has one row per key."""
    return Salting.measure(df, keys).join(df, facts, how)


def lookup_join(
    df: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `salted_join` but skip hot key detection, for `facts` that is nearly always small.

    AQE broadcasts `facts` if it is small at runtime, and otherwise splits the skewed partitions.
    """
    return Salting(tuple(keys), {}).join(df, facts, how)


def _hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
