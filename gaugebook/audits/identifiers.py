"""Detect errors in manually entered ids, ignoring case and surrounding whitespace."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugebook.distributed.joins import salted_join
from gaugebook.distributed.running import with_ordered_id
from gaugebook.folders import materialize
from gaugebook.functions.text import normalise_code
from gaugebook.session import get_parallelism
from gaugebook.sources import lab


def find_pellet_conflicts(results: DataFrame) -> DataFrame:
    """Return each pellet's share and the most frequent pellet for extrusions with several pellets."""
    pair_counts = materialize(
        results.select(
            *(
                normalise_code(name).alias(name)
                for name in ("extrusion_id", "pellet_id")
            )
        )
        .groupBy("extrusion_id", "pellet_id")
        .agg(F.count("*").alias("specimens"))
    ).where("extrusion_id != '' AND pellet_id != ''")
    conflicts = (
        pair_counts.groupBy("extrusion_id")
        .agg(
            F.count("*").alias("pellets"),
            F.sum("specimens").alias("all_specimens"),
            F.expr("min(struct(-specimens, pellet_id)).pellet_id").alias(
                "main_pellet_id"
            ),
        )
        .where("pellets > 1")
    )
    return salted_join(pair_counts, conflicts, ["extrusion_id"]).selectExpr(
        "extrusion_id",
        "pellet_id",
        "specimens",
        "specimens / all_specimens AS share",
        "main_pellet_id",
    )


def extrusion_pellet_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extrusions recorded under multiple pellet ids. Each should have exactly one."""
    return find_pellet_conflicts(lab.specimen_results(spark, data_dir))


def suggest_pellet_ids(results: DataFrame, min_ratio: int = 3) -> DataFrame:
    """Suggest the most frequent id within edit distance 1 of each pellet id.

    A suggestion must appear in at least `min_ratio` times as many files as the id it replaces.

    Blocking keys (`cut`) are generated by splitting each id at every position, with and without the
    character at that position. Two ids are within one edit if and only if some split gives the same
    prefix and suffix. Only the most frequent id per key can be a suggestion, so no pairwise
    comparison is needed and no match is missed.
    """
    file_counts = (
        results.groupBy(normalise_code("pellet_id").alias("pellet_id"))
        .agg(F.count_distinct("source_file").alias("files"))
        .where("pellet_id != ''")
    )
    ranked_ids = materialize(
        with_ordered_id(file_counts, "rank", F.desc("files"), "pellet_id")
    )
    # Keep only the rank and a hash of the key, so a long id is not shuffled once per character.
    blocking_key_sql = "concat(place, ':', left(pellet_id, place), substring(pellet_id, place + skip + 1))"
    blocking_keys = (
        ranked_ids.repartition(get_parallelism(results.sparkSession), "rank")
        .withColumn("place", F.expr("explode(sequence(0, length(pellet_id)))"))
        .withColumn("skip", F.expr("explode(array(0, 1))"))
        .selectExpr("rank", f"unhex(sha2({blocking_key_sql}, 256)) AS cut")
    )
    # Ids sharing a key differ by one character, so the alphabet size bounds each window partition.
    best_rank = F.min("rank").over(Window.partitionBy("cut"))
    suggestions = ranked_ids.toDF("suggestion", "suggestion_files", "best")
    # Spark estimates sizes from the compressed ids and would broadcast without the merge hints.
    return (
        blocking_keys.withColumn("best", best_rank)
        .where("best != rank")
        .groupBy("rank")
        .agg(F.min("best").alias("best"))
        .join(ranked_ids.hint("merge"), "rank")
        .join(suggestions.hint("merge"), "best")
        .where(F.col("suggestion_files") >= min_ratio * F.col("files"))
        .select("pellet_id", "files", "suggestion", "suggestion_files")
    )


def pellet_id_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for pellet ids that are one edit away from a much more frequent id."""
    return suggest_pellet_ids(lab.specimen_results(spark, data_dir))
