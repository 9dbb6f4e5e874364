"""Build a versioned audit trail for each specimen from repeated loads of its report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.distributed.joins import lookup_join, salted_join
from gaugebook.distributed.running import with_running_aggregate
from gaugebook.distributed.sieve import sieve
from gaugebook.folders import materialize
from gaugebook.functions.clock import rig_micros
from gaugebook.schema import LOAD_KEY, MEASUREMENT_COLUMNS, TEXT_COLUMNS
from gaugebook.sinks.tables import ParquetTable, create_scratch_table
from gaugebook.sources import lab

_SPECIMEN_KEY = ("source_file", "sample")


def find_reloaded_files(results: DataFrame) -> DataFrame:
    """Return the files that were loaded more than once, with their `last_load` timestamp."""
    loads = results.groupBy("source_file").agg(
        F.min("processed_at").alias("first_load"),
        F.max("processed_at").alias("last_load"),
    )
    return materialize(loads.where("first_load < last_load").drop("first_load"))


def with_last_load(results: DataFrame) -> DataFrame:
    """Add `last_load` from `find_reloaded_files`, or null for files that were loaded only once.

    Only a bounded-size prefilter is broadcast, and only the rows that pass it are shuffled.
    """
    reloaded = find_reloaded_files(results)
    join_keys = ["source_file"]
    candidates, unmatched = sieve(results, reloaded, join_keys)
    # Spark estimates the file names' size from compressed bytes and would broadcast without the hint.
    joined = lookup_join(candidates, reloaded.hint("merge"), join_keys, "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def write_revision_history(results: DataFrame, target: ParquetTable) -> DataFrame:
    """Write one row per file, sample and version, and return the table as read back.

    A version spans consecutive loads in which the sample has the same set of rows. It is valid
    until the load that changed or removed the sample.
    """
    rows = with_last_load(results)
    # Most files are loaded once, so their samples have a single version and skip change detection.
    single_versions = (
        rows.where("last_load IS NULL")
        .selectExpr(
            *_SPECIMEN_KEY,
            "1L AS version_no",
            "processed_at AS valid_from",
            "1L AS loads",
        )
        .distinct()
    )
    versions = _versions(_compute_sample_digests(rows.where("last_load IS NOT NULL")))
    return target.replace(
        versions.unionByName(single_versions, allowMissingColumns=True)
    )


def specimen_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of every specimen to a scratch table and return it."""
    results = lab.specimen_results(spark, data_dir)
    return write_revision_history(results, create_scratch_table(spark, "history"))


def _compute_sample_digests(results: DataFrame) -> DataFrame:
    """Compute a 120-bit digest of the rows per load and sample, ignoring order and duplicates."""
    values = F.struct(
        # Adding zero normalises -0.0 to 0.0, so that equal values hash the same.
        *(F.col(name) + 0.0 for name in MEASUREMENT_COLUMNS),
        rig_micros("timestamp_start"),
        *TEXT_COLUMNS,
    )
    xor_exprs = (
        f"bit_xor(bigint(conv(substring(digest, {start}, 15), 16, 10)))"
        for start in (1, 16)
    )
    return materialize(
        results.select(
            *LOAD_KEY, "sample", F.sha2(F.to_json(values), 256).alias("digest")
        )
        .distinct()
        .groupBy(*LOAD_KEY, "sample")
        .agg(F.array(*map(F.expr, xor_exprs)).alias("state"))
    )


def _versions(states: DataFrame) -> DataFrame:
    loads = with_running_aggregate(
        states.select(*LOAD_KEY).distinct(),
        "next_load",
        F.min,
        F.col("processed_at"),
        keys=["source_file"],
        order=[F.desc("processed_at")],
    )
    next_states = states.selectExpr(
        *_SPECIMEN_KEY, "processed_at AS next_load", "state AS next_state"
    )
    ended_by = F.expr(
        "CASE WHEN next_load IS NULL THEN NULL WHEN next_state IS NULL THEN 'removed' "
        "WHEN next_state != state THEN 'changed' END"
    )
    transitions = (
        salted_join(states, loads, LOAD_KEY)
        .join(next_states, [*_SPECIMEN_KEY, "next_load"], "left")
        .select(*_SPECIMEN_KEY, "processed_at", "next_load", ended_by.alias("ended_by"))
    )
    end_flag = F.expr("bigint(ended_by IS NOT NULL)")
    return (
        with_running_aggregate(
            transitions,
            "ended",
            F.sum,
            end_flag,
            keys=_SPECIMEN_KEY,
            order=["processed_at"],
        )
        .groupBy(*_SPECIMEN_KEY, F.expr("coalesce(ended, 0) + 1").alias("version_no"))
        .agg(
            F.min("processed_at").alias("valid_from"),
            F.expr("max(next_load) FILTER (WHERE ended_by IS NOT NULL)").alias(
                "valid_to"
            ),
            F.count("*").alias("loads"),
            F.max("ended_by").alias("ended_by"),
        )
    )
