"""Small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, and names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "n_words",
        "kept",
        "domain",
        "fingerprint",
        "text_hash",
        "key",
        "component",
        "lines",
        "line",
    ),
    *(
        "position",
        "matches",
        "found",
        "label",
        "score",
        "ids",
        "length",
        "offset",
        "piece",
    ),
    *("block", "_salt", "_other_0", "Deleted_Runs", "a.b", "two words"),
)


def generate_text(seed: int, words: int, vocabulary: int = 5_000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


LONG_TEXT = generate_text(9010, 60_000)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "ÉCOLE Straße İ 梦 🙂 no break\x1fUNIT\x00nul"),
    (None, generate_text(9005, 30)),
    (None, generate_text(9006, 30)),
    (9007, generate_text(9007, 30)),
    (9007, generate_text(9007, 30)),
    (9008, generate_text(9008, 30)),
    (9008, generate_text(9009, 30)),
    (-9010, LONG_TEXT),
    (9011, "x" * 3_000),
]


def make_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a corpus from (doc_id, text[, lang[, source]]) rows, adding the conflicting columns."""
    padded_rows = [
        (*(*row, None, None)[:4], row[1] and len(row[1]) or None) for row in rows
    ]
    extra_columns = (
        F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES
    )
    return spark.createDataFrame(padded_rows, DOCUMENT_SCHEMA).select(
        "*", *extra_columns
    )


def collect_retained_docs(filtered: DataFrame, docs: DataFrame) -> list[tuple]:
    """Assert that a filter preserved the input columns and return its sorted (doc_id, text)."""
    assert filtered.dtypes == docs.dtypes
    rows = filtered.collect()
    assert all(
        row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    return sorted(((row["doc_id"], row["text"]) for row in rows), key=repr)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing A-Z."""
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)
