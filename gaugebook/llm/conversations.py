"""Repair conversations so that user and assistant turns alternate after any system prompt.

Turns are rows of (conv_id, turn, role, text), ordered by turn with nulls first, then by role and
text. A null role or text is treated as empty, and rows with a null conv_id form one conversation.
Roles are classified by their first letter. A turn has at most one fault, the first that applies:

- blank: it contains only ASCII whitespace;
- duplicate: an earlier turn has the same role and text, which includes duplicate rows;
- truncated: ignoring whitespace, it does not end in a full stop, exclamation or question mark.

Repairs are planned on digests and symbols, once per distinct conversation signature. The texts are
shuffled once, as individual turns, to apply the plans. No task holds all texts of a conversation:
only its signature and edit script (one letter per turn or edit) must fit in memory, however long
it is. Applying the edit script is distributed across all tasks.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from gaugebook.distributed.joins import Salting
from gaugebook.distributed.running import with_running_aggregate
from gaugebook.folders import materialize, release
from gaugebook.frames import join_null_safe
from gaugebook.llm.repair_automaton import (
    ASSISTANT,
    DELETE,
    INSERT,
    KEEP,
    OTHER,
    SYSTEM,
    UNUSABLE,
    USER,
    EditCosts,
    RepairAutomaton,
)
from gaugebook.session import get_parallelism

FAULTS = ("blank", "duplicate", "truncated")

_NO_FAULT = "-"
_TURNS_PER_SEGMENT = 4_096
_ROWS_PER_BATCH = 10_000
_SEGMENT_TYPE = pa.struct(
    dict(first_position=pa.int64(), first_turn=pa.int64(), edits=pa.string())
)
_PLAN_SCHEMA = pa.schema(
    dict(
        signature=pa.string(),
        cost=pa.int64(),
        turns=pa.int64(),
        segments=pa.list_(_SEGMENT_TYPE),
    )
)


@dataclass(frozen=True)
class RepairResult:
    """A per-conversation fault report and the repaired turns.

    `report` has one row per conv_id, with counts of `gaps` in the turn numbers, each of `FAULTS`,
    and `illegal` pairs of adjacent roles. `cost` is the minimum repair cost, and `audit` is the
    edit script, with one letter per edit: Keep, Rerole, Delete, or Insert an empty turn.

    `turns` has conv_id, turn (0-based, contiguous), role, text, and the `edit` that produced it.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame,
    expected_ids: DataFrame | None = None,
    costs: EditCosts = EditCosts(),
) -> RepairResult:
    """Apply the minimum-cost repair to each conversation, dropping all blank and duplicate turns.

    Conversations in `expected_ids` (conv_id) are reported even if they have no turns, with zero
    counts and an empty audit. Texts are compared in full, regardless of length. Other columns are
    ignored, regardless of their names, and an empty input produces empty results.
    """
    normalized = (
        turns.selectExpr(
            "conv_id", "bigint(turn) turn", "string(role) role", "string(text) text"
        )
        .fillna("", ["role", "text"])
        .withColumn("digest", F.substring(F.unhex(F.sha2("text", 256)), 1, 16))
    )
    indexed = materialize(_with_positions_and_faults(normalized))
    summaries = materialize(_build_signatures(_flag_duplicates(indexed), expected_ids))
    signature_counts = materialize(summaries.groupBy("signature").count())
    salting = Salting.from_counts(signature_counts, ["signature"], "count")
    plans = materialize(salting.join(summaries, plan_repairs(signature_counts, costs)))
    release(summaries, signature_counts)
    audit = F.array_join("segments.edits", "").alias("audit")
    report = plans.select("conv_id", "gaps", *FAULTS, "illegal", "cost", audit)
    return RepairResult(report, _apply_plans(plans, indexed, normalized))


def plan_repairs(signatures: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Compute the cost, number of output `turns` and edit script of each distinct `signature`.

    The script is split into `segments` of `edits`, each with its input and output turn offsets.

    Sorting by reversed signature assigns each task one branch of the automaton. Only the nodes on
    the boundary path between two branches are computed by both tasks.
    """
    ordered = signatures.select("signature").orderBy(F.reverse("signature"))
    return ordered.mapInArrow(
        partial(_plan_batches, costs=costs), from_arrow_schema(_PLAN_SCHEMA)
    )


def explode_repair_steps(plans: DataFrame) -> DataFrame:
    """Return one row per conv_id and `new_turn`, with `edit`, `due_role` and any input `position`.

    Segments are repartitioned before being exploded, so no task expands a whole long conversation.
    """
    segment_keys = ["conv_id", "first_position", "first_turn"]
    edit = F.col("edit")
    preceding = (
        Window.partitionBy(segment_keys)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    num_read, num_written = (
        F.count_if(edit != op).over(preceding) for op in (INSERT, DELETE)
    )
    return (
        plans.select("conv_id", "turns", F.inline("segments"))
        .repartition(get_parallelism(plans.sparkSession), *segment_keys)
        .select(
            *segment_keys,
            "turns",
            F.posexplode(F.split("edits", "")).alias("step", "edit"),
        )
        .withColumns({"read": num_read, "new_turn": F.col("first_turn") + num_written})
        .where(edit != DELETE)
        .selectExpr(
            "conv_id",
            "new_turn",
            f"if(edit = '{INSERT}', NULL, first_position + read) AS position",
            "edit",
            # A repaired conversation always ends with an assistant turn.
            "if((turns - new_turn) % 2 = 1, 'assistant', 'user') AS due_role",
        )
    )


def with_transcript_digests(repair: RepairResult) -> DataFrame:
    """Return the report with `repaired_sha256`, the hash of LF-joined repaired "role:text" lines.

    Partial SHA-256 hashes cannot be merged, so each conversation is streamed through one task.
    """
    lines = repair.turns.select(
        "conv_id", "turn", F.concat_ws(":", "role", "text").alias("line")
    )
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    schema = lines.select("conv_id", F.lit("").alias("repaired_sha256")).schema
    hashed = ordered.select("conv_id", F.col("line").cast("binary")).mapInArrow(
        partial(_hash_transcripts, schema=to_arrow_schema(schema)), schema
    )
    joined = join_null_safe(repair.report, hashed, ["conv_id"], "left")
    return joined.fillna({"repaired_sha256": hashlib.sha256().hexdigest()})


def _with_positions_and_faults(turns: DataFrame) -> DataFrame:
    """Add each turn's 0-based `position` and row-level `fault`, and drop its text."""
    keys = ["conv_id", "turn", "role"]
    last_char = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = F.when(last_char == "", "blank").when(~last_char.isin(*".!?"), "truncated")

    # The sort only needs the text as a tiebreaker, when different texts share the same keys.
    is_tied = F.expr("min(xxhash64(text)) != max(xxhash64(text)) AS tied")
    tied_keys = materialize(turns.groupBy(keys).agg(is_tied).where("tied"))
    projected = join_null_safe(turns, tied_keys, keys, "left").select(
        *keys,
        "digest",
        fault.alias("fault"),
        F.when(F.col("tied"), F.col("text")).alias("tied_text"),
        F.spark_partition_id().alias("salt"),
    )
    sort_cols = ["turn", "role", "tied_text", "salt"]
    indexed = with_running_aggregate(
        materialize(projected),
        "position",
        F.sum,
        F.lit(1),
        keys=["conv_id"],
        order=sort_cols,
    )
    return indexed.fillna({"position": 0}).drop("tied_text", "salt")


def _flag_duplicates(indexed: DataFrame) -> DataFrame:
    """Set the `fault` of duplicate turns. Joining on position avoids skew from many duplicates."""
    first_seen = indexed.groupBy("conv_id", "role", "digest").agg(
        F.min("position").alias("position")
    )
    first_seen = first_seen.selectExpr("conv_id", "position", "true AS is_first")
    joined = join_null_safe(
        indexed.drop("digest"), first_seen, ["conv_id", "position"], "left"
    )
    return joined.withColumn(
        "fault", F.expr("if(is_first OR fault = 'blank', fault, 'duplicate')")
    )


def _build_signatures(flagged: DataFrame, expected_ids: DataFrame | None) -> DataFrame:
    """Return one row per conversation, with its `signature` and gap, fault and `illegal` counts."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin(SYSTEM, USER, ASSISTANT), initial).otherwise(OTHER)
    fault = F.col("fault")
    symbol = F.when(fault.isNull(), role).when(fault == "truncated", F.upper(role))
    code_cols = {
        "roles": role,
        "faults": F.coalesce(F.substring(fault, 1, 1), F.lit(_NO_FAULT)),
        "signature": symbol.otherwise(UNUSABLE),
    }

    def concat_codes(df: DataFrame, *keys: Column) -> DataFrame:
        parts = F.sort_array(F.collect_list(F.struct("position", *code_cols))).alias(
            "parts"
        )
        concat_cols = (
            F.array_join(f"parts.{name}", "").alias(name) for name in code_cols
        )
        grouped = df.groupBy("conv_id", *keys).agg(
            F.min("position").alias("position"), parts
        )
        return grouped.select("conv_id", "position", *concat_cols)

    segment_id = F.expr(f"position DIV {_TURNS_PER_SEGMENT}")
    encoded = concat_codes(concat_codes(flagged.withColumns(code_cols), segment_id))
    span = F.try_subtract(F.max("turn"), F.min("turn"))
    gaps = flagged.groupBy("conv_id").agg(
        (span - F.count_distinct("turn") + 1).alias("gaps")
    )
    summaries = join_null_safe(encoded, gaps, ["conv_id"], "inner")
    if expected_ids is not None:
        missing_ids = expected_ids.select("conv_id").subtract(flagged.select("conv_id"))
        summaries = summaries.unionByName(missing_ids, allowMissingColumns=True)

    counts = {name: F.regexp_count("faults", F.lit(name[0])) for name in FAULTS}
    counts["illegal"] = F.regexp_count("roles", F.lit("(?!su|ua|au).(?=.)"))
    return summaries.fillna({"gaps": 0} | dict.fromkeys(code_cols, "")).select(
        "conv_id",
        "signature",
        "gaps",
        *(n.cast("long").alias(name) for name, n in counts.items()),
    )


def _apply_plans(plans: DataFrame, indexed: DataFrame, turns: DataFrame) -> DataFrame:
    # A single-column join key lets the join reuse the shuffle from dropDuplicates.
    row_key = F.to_json(F.struct("conv_id", "turn", "role", "digest")).alias("row")
    keyed = indexed.select("conv_id", "position", "role", row_key)
    texts = turns.select(row_key, "text").dropDuplicates(["row"])
    # Give inserted turns unique keys that match no text, to avoid skew from null join keys.
    placeholder_key = F.to_json(F.struct("conv_id", "new_turn"))
    return (
        join_null_safe(
            explode_repair_steps(plans), keyed, ["conv_id", "position"], "left"
        )
        .withColumn("row", F.coalesce("row", placeholder_key))
        .join(texts, "row", "left")
        .selectExpr(
            "conv_id",
            "new_turn AS turn",
            f"if(edit = '{KEEP}', role, due_role) AS role",
            "coalesce(text, '') AS text",
            "edit",
        )
    )


def _plan_batches(
    batches: Iterator[pa.RecordBatch], costs: EditCosts
) -> Iterator[pa.RecordBatch]:
    automaton = RepairAutomaton(costs)
    for batch in filter(len, batches):
        signatures = batch["signature"].to_pylist()
        plans = (
            (cost, *_split_into_segments(script))
            for cost, script in map(automaton.plan, signatures)
        )
        yield pa.record_batch([signatures, *zip(*plans)], schema=_PLAN_SCHEMA)


def _split_into_segments(edit_script: str) -> tuple[int, list[tuple]]:
    """Return the number of turns an edit script produces, and the script split into segments."""
    num_read, num_written, segments = 0, 0, []
    for start in range(0, len(edit_script), _TURNS_PER_SEGMENT):
        edits = edit_script[start : start + _TURNS_PER_SEGMENT]
        segments.append((num_read, num_written, edits))
        num_read += len(edits) - edits.count(INSERT)
        num_written += len(edits) - edits.count(DELETE)
    return num_written, segments


def _hash_transcripts(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple]:
        lines = (line for batch in batches for line in zip(*batch.to_pydict().values()))
        for conv_id, transcript in groupby(lines, itemgetter(0)):
            sha256 = hashlib.sha256(next(transcript)[1])
            for _, line in transcript:
                sha256.update(b"\n" + line)
            yield conv_id, sha256.hexdigest()

    for chunk in batched(iter_digests(), _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)
