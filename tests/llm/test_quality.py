"""Test quality signals against a pure-Python reference, and host blocking on synthetic hosts."""

from collections import Counter
from random import Random

import pytest

from gaugebook.llm.quality import BetaPrior, drop_low_quality, evaluate_quality
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_text,
    collect_retained_docs,
    split_words,
)
from tests.support.compare import assert_same_rows

SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_signals_match_reference(spark):
    rng = Random(1)
    fragments = ["a ", "a ", "a ", "b\n", "\n", " \n", "é#|", "\r\n"]
    noisy_rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(90)))) for i in range(300)
    ]
    rows = [*noisy_rows, *EDGE_CASE_ROWS]
    signals_df = evaluate_quality(make_corpus_df(spark, rows)).select(
        "doc_id", *SIGNAL_COLUMNS
    )
    assert_same_rows(
        signals_df, [(doc_id, *reference_signals(text)) for doc_id, text in rows]
    )


def test_rules_pass_at_threshold_and_fail_beyond_it(spark):
    repeated_text = f"{generate_text(1, 15)} {generate_text(1, 15)}"
    cases = {
        generate_text(2, 20): [],
        generate_text(2, 19): ["too_short"],
        f"{repeated_text} {generate_text(3, 70)}": [],
        f"{repeated_text} {generate_text(3, 69)}": ["repetitive"],
        f"{generate_text(4, 20)}##": [],
        f"{generate_text(4, 20)}###": ["symbols"],
        f"{generate_text(5, 20)}\nok\nok\nok": [],
        f"{generate_text(5, 20)}\nok\nok\nok\nok": ["duplicate_lines"],
        " ".join(f"AB{100 + i}" for i in range(20)): [],
        " ".join(f"ABC{100 + i}" for i in range(20)): ["capitals"],
        " ".join("abcdefghijklmnopqrst"): ["word_length"],
    }
    results = (
        evaluate_quality(make_corpus_df(spark, enumerate(cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row["failed_rules"] for row in results] == list(cases.values())
    assert [row["kept"] for row in results] == [
        not failed_rules for failed_rules in cases.values()
    ]


def test_blocks_host_only_with_sufficient_evidence(spark):
    hosts = {f"good{i}.example": (30, 3) for i in range(10)}
    hosts |= {"https://WWW.Spam.example:8080/a?b": (2, 40), "spam.example": (1, 40)}
    hosts |= {"unlucky.example": (1, 2), None: (1, 50)}
    texts = [
        (text, host)
        for host, (n_good, n_bad) in hosts.items()
        for text in [generate_text(1, 40)] * n_good + ["junk"] * n_bad
    ]
    rows = [(i, text, None, host) for i, (text, host) in enumerate(texts)]
    docs = make_corpus_df(spark, [*rows, *EDGE_CASE_ROWS])

    results = evaluate_quality(docs).collect()
    assert {row["domain"] for row in results if row["host_blocked"]} == {"spam.example"}
    failure_rates = {row["domain"]: row["host_failure_rate"] for row in results}
    assert (
        3 / 33
        < failure_rates["good0.example"]
        < failure_rates["unlucky.example"]
        < 2 / 3
    )
    assert failure_rates[None] is None

    clean = [
        row[:2]
        for row in rows
        if row[1] != "junk" and "spam" not in str(row[3]).lower()
    ]
    clean += [row for row in EDGE_CASE_ROWS if len(split_words(row[1])) >= 20]
    assert collect_retained_docs(drop_low_quality(docs), docs) == sorted(
        clean, key=repr
    )
    assert sum(row["kept"] for row in results) == len(clean)


def test_beta_prior_fit_recovers_true_parameters(spark):
    rng = Random(2)
    doc_counts = [rng.choice([3, 10, 200]) for _ in range(4_000)]
    hosts = [
        (n_docs, rng.binomialvariate(n_docs, rng.betavariate(2, 8)))
        for n_docs in doc_counts
    ]
    prior = BetaPrior.fit(
        spark.createDataFrame([*hosts, (10**9, 10**9)], ["n_docs", "n_failed"])
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.15)
