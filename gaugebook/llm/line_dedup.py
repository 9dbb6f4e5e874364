"""Deduplicate repeated runs of lines across documents, using only built-in Spark functions.

Documents are encoded as sequences of line ids. In their suffix array, the occurrences of a run are
adjacent and form an LCP interval: a range in which the longest common prefix (LCP) is at least the
run's length. The first occurrence in each interval is kept.

A line is deleted if and only if it belongs to a run that is not all whitespace and also starts at
an earlier position. Every later duplicate of a non-blank line is therefore removed, however short,
while a blank line is removed only with an adjacent line, so new paragraphs stay separated. Callers
can require runs to have at least `min_chars` characters, counting one line break per line. Lines
are split on "\\n" and compared exactly. Positions are ordered by doc_id (nulls last), then by text
hash, then by line number.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.distributed.joins import Salting
from gaugebook.distributed.running import with_running_aggregate
from gaugebook.folders import materialize, release
from gaugebook.frames import compute_once, join_null_safe
from gaugebook.functions.text import is_blank
from gaugebook.llm.prefix_doubling import rank_prefixes, build_suffix_array
from gaugebook.llm.shards import DOCUMENT_KEY, apply_preserving_columns, text_hash

_INTERVAL_KEY = ["depth", "interval"]


def deduplicate_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Return doc_id, deduplicated `text`, n_lines, n_deleted_lines and deleted_runs for each row.

    A null text stays null and has no lines; a text with every line deleted becomes empty. Rows with
    the same doc_id and text count as one document and get the same result. Texts, lines and runs
    may have any length. Empty input returns no rows, and other columns are ignored.
    """
    deduplicated = _remove_duplicate_runs(docs.select("doc_id", "text"), min_chars)
    return deduplicated.select(
        "doc_id", "text", "n_lines", "n_deleted_lines", "deleted_runs"
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Replace each text with its `deduplicate_lines` result, preserving the input columns.

    A row is dropped if its deletions leave only whitespace. If an integer `n_chars` column exists,
    it is updated to the new length of each edited text. Other columns pass through unchanged,
    regardless of their names.
    """
    length_type = dict(docs.dtypes).get("n_chars")
    length_cols = ["n_chars"] if length_type in ("int", "bigint") else []

    def deduplicate(df: DataFrame) -> DataFrame:
        is_edited = F.col("n_deleted_lines") > 0
        result = _remove_duplicate_runs(df, min_chars).where(
            ~is_edited | F.col("text").rlike(r"\S")
        )
        for name in length_cols:
            length = F.when(is_edited, F.length("text").cast(length_type)).otherwise(
                F.col(name)
            )
            result = result.withColumn(name, length)
        return result

    return apply_preserving_columns(docs, ["doc_id", "text", *length_cols], deduplicate)


def find_duplicate_runs(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Return the runs to delete, each with the location of its first occurrence.

    Columns: doc_id, text_hash, first_line, n_lines, source_doc_id, source_line, occurrences. Line
    numbers are zero-based. Runs in a document may overlap, but none is nested in another.
    """
    if min_chars < 1:
        raise ValueError("min_chars must be positive")
    lines = _find_candidate_segments(docs, min_chars)
    run_starts = lines.where("starts_run")
    ranked = rank_prefixes(lines)
    suffixes = build_suffix_array(ranked, run_starts).join(run_starts, "position")
    members = materialize(_assign_lcp_intervals(suffixes))
    release(lines, ranked)

    intervals = materialize(
        members.groupBy(*_INTERVAL_KEY)
        .agg(
            F.min(F.expr("if(lcp >= depth, lcp, NULL)")).cast("int").alias("n_lines"),
            F.min("position").alias("source_position"),
            F.min_by("doc_id", "position").alias("source_doc_id"),
            F.min_by("first_line", "position").alias("source_line"),
            F.count("*").alias("occurrences"),
        )
        .where("occurrences > 1")
    )
    occurrences = Salting.from_counts(intervals, _INTERVAL_KEY, "occurrences").join(
        members, intervals
    )
    return _drop_nested_runs(occurrences.where("position > source_position")).select(
        *DOCUMENT_KEY,
        "first_line",
        "n_lines",
        "source_doc_id",
        "source_line",
        "occurrences",
    )


def _find_candidate_segments(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the segments to index, as a materialized DataFrame with one row per line.

    A unique line cannot be part of a duplicate run, so it only separates the segments around it.
    Segments that are blank or shorter than `min_chars` contain no run and are also excluded.
    """
    split_docs = docs.select(
        "doc_id", text_hash(), F.split("text", "\n").alias("lines")
    )
    lines = materialize(
        split_docs.select(
            *DOCUMENT_KEY, F.posexplode("lines").alias("line", "content")
        ).select(
            *DOCUMENT_KEY,
            "line",
            F.expr("unhex(md5(content)) AS digest"),
            F.expr("length(content) + 1 AS chars"),
            is_blank("content").alias("blank"),
        )
    )
    duplicate_digests = lines.groupBy("digest").count().where("count > 1")
    symbols = materialize(
        duplicate_digests.withColumn("symbol", F.monotonically_increasing_id())
    )
    salting = Salting.from_counts(symbols, ["digest"], "count")
    repeated_lines = (
        salting.join(lines, symbols.drop("count")).drop("digest").distinct()
    )

    document_order = F.asc_nulls_last("doc_id"), F.col("text_hash")
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line")
    segment_window = Window.partitionBy(*DOCUMENT_KEY, "stretch")

    def count_lines_within_min_chars(offset_col: str) -> Column:
        return F.count("*").over(
            segment_window.orderBy(offset_col).rangeBetween(0, min_chars - 1)
        )

    def distance_to_non_blank(skip: int) -> Column:
        # Sort descending, because Spark recomputes an unbounded-following frame for every row.
        lookahead = segment_window.orderBy(F.desc("line")).rowsBetween(
            Window.unboundedPreceding, -skip
        )
        return F.min(F.expr("if(blank, NULL, line)")).over(lookahead) - F.col("line")

    has_text = ~F.bool_and("blank").over(segment_window)
    remaining_chars = F.max("end").over(segment_window) - F.col("start")
    remaining_lines = F.row_number().over(segment_window.orderBy(F.desc("line")))
    candidates = (
        repeated_lines.repartitionByRange(*document_order)
        .withColumn("stretch", F.col("line") - F.row_number().over(document_window))
        .withColumn("end", F.sum("chars").over(document_window))
        .withColumn("start", F.col("end") - F.col("chars"))
        .withColumns(
            {
                "remaining": remaining_lines,
                "to_text": distance_to_non_blank(skip=0),
                "to_next_text": F.coalesce(
                    distance_to_non_blank(skip=1), remaining_lines
                ),
            }
        )
        .select(
            *DOCUMENT_KEY,
            "line",
            "symbol",
            "remaining",
            (has_text & (F.sum("chars").over(segment_window) >= min_chars)).alias(
                "holds_run"
            ),
            (F.isnotnull("to_text") & (remaining_chars >= min_chars)).alias(
                "starts_run"
            ),
            F.greatest(
                count_lines_within_min_chars("start"), F.col("to_text") + 1
            ).alias("shortest_run"),
            F.greatest(count_lines_within_min_chars("end"), "to_next_text").alias(
                "longest_dependent_run"
            ),
        )
        .where("holds_run")
    )
    # A document must stay in one partition for its lines to get consecutive positions.
    sorted_lines = candidates.sortWithinPartitions(*document_order, "line")
    segments = materialize(
        sorted_lines.withColumn("position", F.monotonically_increasing_id())
    )
    release(lines, symbols)
    return segments


def _assign_lcp_intervals(suffixes: DataFrame) -> DataFrame:
    """Return one row per suffix and relevant `depth`, with the first slot of its LCP `interval`.

    The relevant depths are the lengths of the shortest run starting at the suffix's first line and
    of the longer runs that need that line to be non-blank or reach `min_chars`. These cover all
    other runs, and there are at most two per line.
    """
    depths = F.sequence(
        "shortest_run", F.greatest("shortest_run", "longest_dependent_run")
    )
    exploded = suffixes.select(
        *DOCUMENT_KEY,
        F.col("line").alias("first_line"),
        "position",
        "slot",
        "lcp",
        F.explode(depths).alias("depth"),
    )
    start_slot = F.expr("if(lcp < depth, slot, NULL)")
    filled = with_running_aggregate(
        exploded, "interval", F.max, start_slot, keys=["depth"], order=["slot"]
    )
    return filled.withColumn("interval", F.coalesce(start_slot, "interval"))


def _drop_nested_runs(runs: DataFrame) -> DataFrame:
    """Drop runs that are fully contained in another run of the same document."""
    end = F.col("first_line") + F.col("n_lines")
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("first_line", F.desc("n_lines"))
    max_prev_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return runs.withColumn("reached", F.coalesce(max_prev_end, F.lit(0))).where(
        end > F.col("reached")
    )


def _remove_duplicate_runs(docs: DataFrame, min_chars: int) -> DataFrame:
    duplicates = find_duplicate_runs(docs, min_chars)
    run_struct = F.struct(*duplicates.drop(*DOCUMENT_KEY).columns)
    runs_by_doc = materialize(
        duplicates.groupBy(*DOCUMENT_KEY).agg(
            F.sort_array(F.collect_list(run_struct)).alias("deleted_runs")
        )
    )
    split_docs = compute_once(
        join_null_safe(
            docs.select("*", text_hash()), runs_by_doc, DOCUMENT_KEY, "left"
        ),
        lines=F.coalesce(F.split("text", "\n"), F.array()),
        deleted_runs=F.coalesce("deleted_runs", F.array()),
    )
    kept_lines_sql = """flatten(zip_with(
        array_prepend(transform(deleted_runs, run -> run.first_line + run.n_lines), 0),
        array_append(deleted_runs.first_line, size(lines)),
        (a, b) -> if(a < b, transform(sequence(a, b - 1), i -> lines[i]), array())
    ))"""
    return compute_once(split_docs, kept_lines=F.expr(kept_lines_sql)).withColumns(
        {
            "text": F.when(F.isnotnull("text"), F.array_join("kept_lines", "\n")),
            "n_lines": F.size("lines").cast("long"),
            "n_deleted_lines": (F.size("lines") - F.size("kept_lines")).cast("long"),
        }
    )
