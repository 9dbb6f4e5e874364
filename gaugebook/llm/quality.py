"""Rule-based quality filtering for documents and their source hosts.

A host that mostly serves low-quality pages is blocked, including its pages that pass the rules.
Because a few bad pages are weak evidence about a small host, failure rates are shrunk towards a
beta prior fitted to all hosts (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.distributed.joins import Salting
from gaugebook.folders import materialize
from gaugebook.llm.arrays import (
    distinct_per_row,
    extend_hashes,
    offsets_to_row_ids,
    row_sums,
)
from gaugebook.llm.shards import ID_COLUMNS, annotate, apply_preserving_columns
from gaugebook.llm.words import TokenizedTexts, text_bytes

REPEAT_WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"

_SIGNALS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_capitals long"
)

# Matches a URL or bare hostname and captures the domain, without a leading www.
_DOMAIN_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"

# The prior's effective sample size is at least that of a uniform prior.
_MIN_PRIOR_STRENGTH = 2.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. A value equal to a threshold passes.

    A host is blocked if its smoothed failure rate exceeds `max_host_failure_rate` by more than
    `host_margin` posterior standard deviations.
    """

    min_words: int = 20
    max_repeated_words_pct: int = 30
    max_symbols_per_100_words: int = 10
    max_duplicate_lines_pct: int = 50
    max_capitals_pct: int = 40
    min_mean_word_length: int = 2
    max_mean_word_length: int = 20
    max_host_failure_rate: float = 0.5
    host_margin: float = 2.0

    def base_failures(self) -> dict[str, Column]:
        """Return the failure conditions for texts that are too short or too repetitive."""
        words = F.col("n_words")
        repeated_words = F.col("n_repeat_words")
        return {
            "too_short": words < self.min_words,
            "repetitive": 100 * repeated_words > self.max_repeated_words_pct * words,
        }

    def failures(self) -> dict[str, Column]:
        """Return the failure condition of each rule, keyed by rule name."""
        words = F.col("n_words")
        chars = F.col("word_chars")
        lines = F.col("n_lines")
        return self.base_failures() | {
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * words,
            "duplicate_lines": 100 * F.col("n_dup_lines")
            > self.max_duplicate_lines_pct * lines,
            "capitals": 100 * F.col("n_capitals") > self.max_capitals_pct * chars,
            "word_length": ~chars.between(
                self.min_mean_word_length * words, self.max_mean_word_length * words
            ),
        }


DEFAULT_RULES = QualityRules()


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate. `strength` is its effective sample size in documents."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_stats: DataFrame) -> BetaPrior:
        """Fit to host failure rates by the method of moments, correcting for sampling variance.

        Hosts are weighted equally, so a very large host cannot dominate the prior. The strength is
        capped at the total number of documents.
        """
        rate = F.col("n_failed") / F.col("n_docs")
        mean, variance, mean_inverse_size, total_docs = host_stats.agg(
            F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs")), F.sum("n_docs")
        ).first()
        if variance is None or mean_inverse_size == 1 or mean in (0, 1):
            return cls(mean or 0.0, _MIN_PRIOR_STRENGTH)
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        strength = 1 / correlation - 1 if correlation > 0 else total_docs
        return cls(mean, max(_MIN_PRIOR_STRENGTH, float(min(strength, total_docs))))


def evaluate_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the quality signals, failed rules, host verdict and `kept` flag for each input row.

    A document is kept if it passes every rule and its host is not blocked. `host_col` names a
    column of URLs or hostnames; where it is null or empty, only the rules apply. A null or empty
    text has all signals set to zero and fails as too short. Duplicate rows each count towards their
    host. Long texts are not truncated. Empty input returns no rows, and other columns are ignored.
    """
    rule_results = materialize(check_rules(docs, host_col, rules))
    return _join_host_verdicts(rule_results, evaluate_hosts(rule_results, rules))


def drop_low_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that `evaluate_quality` keeps, preserving all columns regardless of name.

    The texts are read twice to avoid materializing them between the two steps.
    """

    def filter_docs(df: DataFrame) -> DataFrame:
        host_stats = evaluate_hosts(check_rules(df, host_col, rules, keep=()), rules)
        blocked_hosts = materialize(host_stats.where("host_blocked").select("domain"))
        passing_docs = check_rules(df, host_col, rules, df.columns).where(
            "size(failed_rules) = 0"
        )
        return Salting.from_counts(host_stats, ["domain"], "n_docs").join(
            passing_docs, blocked_hosts, "left_anti"
        )

    return apply_preserving_columns(docs, ["text", host_col], filter_docs)


def check_rules(
    docs: DataFrame,
    host_col: str,
    rules: QualityRules = DEFAULT_RULES,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Return the `keep` columns plus the signals, `base_failed`, `failed_rules` and `domain`."""
    domain = F.nullif(
        F.regexp_extract(F.lower(F.trim(host_col)), _DOMAIN_PATTERN, 1), F.lit("")
    )
    failed_names = (
        F.when(condition, name) for name, condition in rules.failures().items()
    )
    too_short, repetitive = rules.base_failures().values()
    return annotate(
        docs.withColumn("domain", domain),
        _compute_signals,
        _SIGNALS_SCHEMA,
        [*keep, "domain"],
    ).withColumns(
        {
            "base_failed": too_short | repetitive,
            "failed_rules": F.array_compact(F.array(*failed_names)),
        }
    )


def evaluate_hosts(
    rule_results: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return failure counts, the smoothed `host_failure_rate` and `host_blocked` per `domain`.

    Failures are counted both in total and by rule.
    """
    counts_by_rule = (
        F.count_if(F.array_contains("failed_rules", name)).alias(f"n_failed_{name}")
        for name in rules.failures()
    )
    n_failed = F.count_if(F.size("failed_rules") > 0)
    host_stats = materialize(
        rule_results.dropna(subset="domain")
        .groupBy("domain")
        .agg(F.count("*").alias("n_docs"), n_failed.alias("n_failed"), *counts_by_rule)
    )
    prior = BetaPrior.fit(host_stats)
    posterior_strength = F.col("n_docs") + prior.strength
    rate = (F.col("n_failed") + prior.mean * prior.strength) / posterior_strength
    lower_bound = rate - rules.host_margin * F.sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    return host_stats.withColumns(
        {
            "host_failure_rate": rate,
            "host_blocked": lower_bound > rules.max_host_failure_rate,
        }
    )


def _join_host_verdicts(rule_results: DataFrame, host_stats: DataFrame) -> DataFrame:
    verdicts = host_stats.select("domain", "host_failure_rate", "host_blocked")
    joined = Salting.from_counts(host_stats, ["domain"], "n_docs").join(
        rule_results, verdicts, "left"
    )
    return joined.fillna({"host_blocked": False}).withColumn(
        "kept", (F.size("failed_rules") == 0) & ~F.col("host_blocked")
    )


def _compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedTexts.split(texts)
    data, offsets = text_bytes(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": row_sums(word_lengths, words.bounds),
        "n_symbols": row_sums(is_symbol[data], offsets),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": row_sums(_flag_repeated_words(words), words.bounds),
        "n_lines": n_lines,
        "n_capitals": row_sums((data >= ord("A")) & (data <= ord("Z")), offsets),
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines.values)).to_numpy() > 0
    row_ids = offsets_to_row_ids(lines.offsets.to_numpy())[has_word]
    line_ids = lines.values.dictionary_encode().indices.to_numpy()[has_word]
    _, offsets = distinct_per_row(row_ids, line_ids, len(texts))
    return np.bincount(row_ids, minlength=len(texts)), np.diff(offsets)


def _flag_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words in any n-gram that occurs more than once in the same text."""
    width = REPEAT_WINDOW_WORDS
    row_ids = words.owners
    word_ids = words.ids.astype(np.uint64)
    n_ngrams = max(0, len(word_ids) - width + 1)
    ngram_hashes = row_ids[:n_ngrams].astype(np.uint64) + np.uint64(1)
    for shift in range(width):
        ngram_hashes = extend_hashes(ngram_hashes, word_ids[shift : shift + n_ngrams])
    starts = np.flatnonzero(row_ids[:n_ngrams] == row_ids[width - 1 :])
    _, inverse, counts = np.unique(
        ngram_hashes[starts], return_inverse=True, return_counts=True
    )
    starts = starts[counts[inverse] > 1]
    is_repeated = np.zeros(len(word_ids), bool)
    for shift in range(width):
        is_repeated[starts + shift] = True
    return is_repeated
