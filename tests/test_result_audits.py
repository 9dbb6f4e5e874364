"""Test results table audits that have no SQL definition against brute-force references."""

import math
from collections import Counter
from os.path import commonprefix

from gaugebook.audits import copies, identifiers, results
from tests.support.builders import make_results_df, specimen
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.lab_data import group_by
from tests.support.plain_report import strip_whitespace
from tests.support.settings import get_executed_plan


def is_one_edit_apart(a, b):
    prefix_len = len(commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def test_pellet_typos(spark, data):
    by_id = group_by(
        data.results, lambda row: strip_whitespace(row["pellet_id"]).upper()
    )
    file_counts = {
        key: len({row["source_file"] for row in rows})
        for key, rows in by_id.items()
        if key
    }
    expected = []
    for pellet_id, count in file_counts.items():
        candidates = [
            key
            for key in file_counts
            if file_counts[key] >= 3 * count and is_one_edit_apart(pellet_id, key)
        ]
        if candidates:
            best_match = min(candidates, key=lambda key: (-file_counts[key], key))
            expected.append((pellet_id, count, best_match, file_counts[best_match]))
    assert expected
    assert_same_rows(identifiers.pellet_id_typos(spark, data.path), expected)


def test_transposition_counts_as_two_edits(spark):
    rows = [specimen(pellet_id="ABCD", source_file=name) for name in "xyz"]
    rows += [
        specimen(pellet_id=typo)
        for typo in ("ACBD", "BCD", "ABCDD", "AB\U0001f600D", "BCDA")
    ]
    suggestions = identifiers.suggest_pellet_ids(make_results_df(spark, rows)).collect()
    assert {row.pellet_id for row in suggestions} == {"BCD", "ABCDD", "AB\U0001f600D"}


def test_detects_typo_at_end_of_long_id(spark):
    long_id = "PL-" + "é1" * 2_000
    rows = [specimen(pellet_id=long_id, source_file=name) for name in "xyz"]
    suggestions_df = identifiers.suggest_pellet_ids(
        make_results_df(spark, [*rows, specimen(pellet_id=long_id[:-1] + "2")])
    )
    assert [row.suggestion for row in suggestions_df.collect()] == [long_id.upper()]


def test_typo_detection_does_not_broadcast(spark):
    rows = [specimen(pellet_id="P100", source_file=name) for name in "xyz"]
    rows.append(specimen(pellet_id="P10"))
    suggestions_df = identifiers.suggest_pellet_ids(make_results_df(spark, rows))
    assert suggestions_df.collect() == [("P10", 1, "P100", 3)]
    assert "Broadcast" not in get_executed_plan(suggestions_df)


def test_overlapping_reports(spark, data):
    def get_measurements(row):
        return row["youngs_modulus_mpa"], row["max_stress_mpa"], row["break_pct"]

    valid_rows = [
        r
        for r in data.results
        if all(x is not None and math.isfinite(x) for x in get_measurements(r))
    ]
    components = {}
    for rows in group_by(
        valid_rows, lambda r: (get_measurements(r), r["sample"], r["extrusion_id"])
    ).values():
        names = {row["source_file"] for row in rows}
        if len(names) > 1:
            merged = names.union(*(components.get(name, ()) for name in names))
            components |= dict.fromkeys(merged, merged)
    expected = [
        (name, min(component), len(component)) for name, component in components.items()
    ]
    assert_same_rows(copies.overlapping_report_groups(spark, data.path), expected)


def test_audit_samples_up_to_five_distinct_specimens_per_pellet(spark, data):
    sampled_rows = collect_rows(results.audit_specimen_sample(spark, data.path))
    sampled_by_pellet = group_by(sampled_rows, lambda row: row["pellet_id"])
    results_by_pellet = group_by(data.results, lambda row: row["pellet_id"])
    assert sampled_by_pellet.keys() == results_by_pellet.keys() - {""}
    for pellet, rows in sampled_by_pellet.items():
        population = {
            (row["source_file"], row["sample"]) for row in results_by_pellet[pellet]
        }
        sample_size = min(5, len(population))
        assert sorted(row["draw_no"] for row in rows) == list(range(1, sample_size + 1))
        assert (
            len({(row["source_file"], row["sample"]) for row in rows} & population)
            == sample_size
        )
        assert {(r["population"], r["weight"]) for r in rows} == {
            (len(population), len(population) / sample_size)
        }

    reordered_df = make_results_df(spark, data.results[::-1] * 2).repartition(5)
    assert_same_rows(results.sample_specimens(reordered_df), sampled_rows)


def test_duplicates_do_not_increase_sampling_probability(spark):
    samples = [*range(10), *[0] * 10]
    rows = [
        specimen(pellet_id=f"P{pellet}", sample=s)
        for pellet in range(600)
        for s in samples
    ]
    sampled_rows = results.sample_specimens(
        make_results_df(spark, rows), seed=7
    ).collect()
    assert all(
        250 < count < 350
        for count in Counter(row.sample for row in sampled_rows).values()
    )
