"""Text analysis of operators' free-text notes on specimens."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.analytics.specimens import FILM_KEYS, STRENGTH_COLUMN, direction
from gaugebook.distributed.joins import Salting
from gaugebook.distributed.quantiles import with_medians
from gaugebook.distributed.sketches import coalesce_for_sketching
from gaugebook.folders import materialize
from gaugebook.frames import compute_once, named_struct
from gaugebook.functions.numbers import positive
from gaugebook.functions.text import is_blank, normalise_text
from gaugebook.sources import lab


class Topic(NamedTuple):
    """A note category, defined by regular expressions that match word stems.

    A clause matches if its non-negated text matches `words` (and `context`, if set), or if its
    negated text matches `denied`.
    """

    family: str
    name: str
    words: str
    context: str = ""
    denied: str = ""


_GRIP_PATTERN = "jaw|grip|clamp"
_BREAK_PATTERN = "break|broke|broken|fail|fractur|snap|tear|tore|torn"

TOPICS = (
    Topic(
        "handling fault",
        "slipped in the grips",
        "slid|slip|pulled out|regrip|jaw pressure",
    ),
    Topic(
        "handling fault", "broke at the grips", _BREAK_PATTERN, context=_GRIP_PATTERN
    ),
    Topic(
        "handling fault",
        "misaligned",
        "misalign|skew|crooked|twist",
        denied="straight|align",
    ),
    Topic(
        "handling fault",
        "several layers",
        "stuck|doubl|two",
        context="strip|layer|together",
    ),
    Topic(
        "handling fault", "spoiled test", "abort|invalid|discard|void", denied="valid"
    ),
    Topic("cutting defect", "damaged edge", "nick|notch|ragged|burr|chip|fray"),
    Topic("cutting defect", "uneven width", "uneven width|too narrow|too wide|taper"),
    Topic(
        "film defect", "gel or inclusion", "gel|speck|inclusion|contaminat|fish ?eye"
    ),
    Topic("film defect", "hole or bubble", "pinhole|hole|bubbl|blister"),
    Topic("film defect", "die line or scratch", "die line|streak|scratch"),
    Topic("film defect", "haze", "haz|milky|cloud"),
    Topic("film defect", "tacky surface", "tack|sticky|greas|oil"),
    Topic("film defect", "curl or wrinkle", "curl|wrinkl|creas|fold"),
    Topic("film defect", "delamination", "peel|delaminat"),
    Topic("failure mode", "early necking", "neck"),
    Topic("failure mode", "stress whitening", "whiten"),
    Topic("failure mode", "tearing", "tore|tear|torn"),
    Topic("procedure", "conditioning", "condition|dried|oven|desiccat"),
    Topic("procedure", "room climate", "room|humid|[0-9]+ ?°c"),
    Topic("procedure", "thickness", "thick|[0-9]+ ?[µμu]m"),
    Topic("procedure", "place on the roll", "start|end|middle", context="roll"),
    Topic("procedure", "new blade", "new|chang|fresh", context="blade"),
    Topic("procedure", "repeated", "retest|repeat"),
    Topic("no fault", "good test", "clean break|ok|good|fine"),
    Topic("no fault", "placeholder", "^(?:n/?a|none|null)$"),
)

# A stem may double its last letter and take one of these English suffixes.
_SUFFIX_PATTERN = r"(?:(?<=(\w))\1)?(?:e|e?s|ed|ing|y|age|ity|i?ness|ion|ment|ure)?"

# Matches the negated spans of a clause: a word before "free", or everything from a negation up to
# "and". The last item of a list, as in "free of gels and bubbles", is also negated.
_NEGATION_PATTERN = (
    r"(?U)\b(?:(?:without|free of)\b.*?(?=\band\b(?! \w+s\s*$)|$)"
    r"|(?:no|not|never|\w+n['’]t)\b.*?(?=\band\b|$)"
    r"|\w++(?<!ed)[- ]free\b(?! of\b))"
)
_CLAUSE_END_PATTERN = r"(?U)[,;:!?]|\.(?!\d)|\bbut\b"
_KEYWORD_PATTERN = r"\p{L}{4,}"
_STOP_WORDS = [
    "about",
    "after",
    "again",
    "also",
    "from",
    "here",
    "that",
    "this",
    "were",
    "with",
]


def find_frequent_notes(results: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find notes that make up at least `min_share` of all notes, ignoring case and whitespace.

    Uses a single-pass top-k sketch sized to keep the error below 10% of `min_share`. The threshold
    is set 10% below `min_share` to avoid false negatives.
    """
    threshold = 0.9 * min_share
    top_notes = F.expr(
        f"approx_top_k(note, {int(2 / threshold)}, {int(50 / min_share)})"
    )
    return (
        coalesce_for_sketching(results.where(~is_blank("notes")))
        .select(normalise_text("notes").alias("note"))
        .agg(F.count("note").alias("all_notes"), top_notes.alias("commonest"))
        .select("all_notes", F.inline("commonest").alias("note", "occurrences"))
        .where(F.col("occurrences") >= threshold * F.col("all_notes"))
        .drop("all_notes")
    )


def approx_frequent_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent operator notes with their approximate counts."""
    return find_frequent_notes(lab.specimen_results(spark, data_dir))


def relate_notes_to_strength(
    results: DataFrame,
    topics: Sequence[Topic] = TOPICS,
    weak_threshold: float = 0.8,
) -> DataFrame:
    """Return the specimen count and relative strength statistics for each note topic.

    A note counts towards every topic it matches. An unmatched note falls back to its most frequent
    keyword, in the family "other". It is unclassified only if it shares no keyword with another
    unmatched specimen.

    A specimen is `compared` with the median of its film and direction if that group has at least
    five specimens, and is weak if its ratio to the median is below `weak_threshold`.
    `relative_strength` is the geometric mean of these ratios. `weak_lift` is the topic's share of
    weak specimens divided by the share among specimens without a note.
    """
    # Aggregate first so the regexes run once per distinct note rather than once per specimen.
    note_stats = (
        _with_log_ratio(results)
        .groupBy(normalise_text("notes").alias("note"))
        .agg(
            F.count("*").alias("specimens"),
            F.count("log_ratio").alias("compared"),
            F.count_if(F.exp("log_ratio") < weak_threshold).alias("weak"),
            F.sum("log_ratio").alias("log_ratios"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per topic.
    baseline_weak_share = F.expr("max(if(topic = 'no note', weak_share, NULL)) OVER ()")
    return (
        _with_topics(note_stats, topics)
        .groupBy("family", "topic")
        .agg(
            F.expr("min(struct(-specimens, note)).note").alias("commonest_note"),
            F.sum("specimens").alias("specimens"),
            F.sum("compared").alias("compared"),
            F.sum("weak").alias("weak"),
            F.expr("exp(try_divide(sum(log_ratios), sum(compared)))").alias(
                "relative_strength"
            ),
            F.expr("try_divide(sum(weak), sum(compared))").alias("weak_share"),
        )
        .withColumn("weak_lift", F.try_divide("weak_share", baseline_weak_share))
    )


def note_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the defects and handling faults in the notes and how each relates to low strength."""
    return relate_notes_to_strength(lab.specimen_results(spark, data_dir))


def _with_log_ratio(results: DataFrame) -> DataFrame:
    specimens = results.select(
        "extrusion_id",
        direction().alias("direction"),
        "notes",
        positive(STRENGTH_COLUMN).alias(STRENGTH_COLUMN),
    )
    is_comparable = F.expr(
        f"extrusion_id != '' AND direction IS NOT NULL AND {STRENGTH_COLUMN} IS NOT NULL"
    )
    log_ratio = F.expr(f"if(n >= 5, ln({STRENGTH_COLUMN}) - ln(median), NULL)")
    return (
        with_medians(
            specimens.where(is_comparable),
            FILM_KEYS,
            {"median": F.col(STRENGTH_COLUMN)},
        )
        .select("notes", log_ratio.alias("log_ratio"))
        .unionByName(
            specimens.where(~is_comparable).select("notes"), allowMissingColumns=True
        )
    )


def _with_topics(notes: DataFrame, topics: Sequence[Topic]) -> DataFrame:
    """Explode the notes into one row per `note` and matching topic."""

    def make_label(family: str, name: Column | str) -> Column:
        return named_struct(family=F.lit(family), topic=F.lit(name))

    def split_by_negation(clause: Column) -> Column:
        negated_text = F.array_join(
            F.regexp_extract_all(clause, F.lit(_NEGATION_PATTERN), 0), " "
        )
        return F.array(F.regexp_replace(clause, _NEGATION_PATTERN, ""), negated_text)

    clauses = F.transform(F.split("note", _CLAUSE_END_PATTERN), split_by_negation)
    topic_matches = (
        F.when(_mentions(topic), make_label(topic.family, topic.name))
        for topic in topics
    )
    non_negated_text = F.array_join(
        F.transform("clauses", lambda clause: clause[0]), " "
    )
    words = F.array_except(
        F.regexp_extract_all(non_negated_text, F.lit(_KEYWORD_PATTERN), 0),
        F.lit(_STOP_WORDS),
    )
    notes = materialize(
        compute_once(notes, clauses=clauses)
        .transform(
            compute_once, found=F.array_compact(F.array(*topic_matches)), words=words
        )
        .drop("clauses")
        .withColumn("note_id", F.monotonically_increasing_id())
    )

    keywords = _extract_keywords(notes.where("size(found) = 0"))
    keyword = F.col("keyword")
    labels = (
        F.when(F.col("note") == "", F.array(make_label("none", "no note")))
        .when(F.size("found") > 0, F.col("found"))
        .when(keyword.isNotNull(), F.array(make_label("other", keyword)))
        .otherwise(F.array(make_label("none", "unclassified")))
    )
    return notes.join(keywords, "note_id", "left").select("*", F.inline(labels))


def _mentions(topic: Topic) -> Column:
    def contains_stem(text: Column, stems: str) -> Column:
        return text.rlike(rf"(?U)\b(?:{stems}){_SUFFIX_PATTERN}\b")

    def matches_clause(clause: Column) -> Column:
        is_match = contains_stem(clause[0], topic.words)
        if topic.context:
            is_match &= contains_stem(clause[0], topic.context)
        return (
            is_match | contains_stem(clause[1], topic.denied)
            if topic.denied
            else is_match
        )

    return F.exists("clauses", matches_clause)


def _extract_keywords(notes: DataFrame) -> DataFrame:
    """Return the `keyword` for each `note_id`: its word with the highest specimen count.

    Words that occur in only one specimen are ignored. Ties are broken lexicographically.
    """
    note_words = notes.select("note_id", F.explode("words").alias("word"), "specimens")
    word_counts = note_words.groupBy("word").agg(
        F.sum("specimens").alias("total"), F.count("*").alias("uses")
    )
    recurring_words = materialize(word_counts.where("total > 1"))
    candidates = Salting.from_counts(recurring_words, ["word"], "uses").join(
        note_words, recurring_words
    )
    return candidates.groupBy("note_id").agg(
        F.expr("min_by(word, struct(-total, word)) AS keyword")
    )
