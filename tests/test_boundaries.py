"""Boundary tests with hand-computed expected values, independent of the SQL definitions."""

import math
from datetime import datetime, timedelta

import pytest

from gaugebook.analytics import process_control, rankings, staff, summaries
from gaugebook.audits import (
    backlog,
    copies,
    identifiers,
    ingest_log,
    lineage,
    plausibility,
    reconciliation,
    results,
)
from gaugebook.plans import history, stages
from gaugebook.streaming import arrivals, log_monitors, strength
from tests.support.builders import (
    make_timestamp,
    make_log_record,
    make_notification,
    specimen,
)
from tests.support.compare import assert_same_rows
from tests.support.lab_data import LabData

NOON = datetime(2025, 1, 15, 12)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query against tables containing only the given rows."""
    return lambda query, **tables: query(spark, LabData.write(tmp_path, tables).path)


def pulls(*strengths: float, day: int = 0, **overrides: object) -> list[dict]:
    tested_at = NOON + timedelta(days=day)
    return [
        specimen(max_stress_mpa=float(x), timestamp_start=tested_at, **overrides)
        for x in strengths
    ]


def test_gap_of_exactly_thirty_minutes_does_not_end_session(run):
    rows = [
        specimen(timestamp_start=NOON + timedelta(seconds=s)) for s in (0, 1_800, 3_601)
    ]
    sessions_df = run(staff.operator_sessions, specimen_results=rows)
    expected = [(NOON, 2), (NOON + timedelta(seconds=3_601), 1)]
    assert_same_rows(sessions_df.select("session_start", "pulls"), expected)


def test_burst_requires_three_events_with_gaps_of_at_most_five_minutes(run):
    seconds = (0, 300, 600, 900.000001, 901)
    events = [
        make_notification(i, event_time=make_timestamp(seconds=s))
        for i, s in enumerate(seconds)
    ]
    bursts_df = run(arrivals.stream_upload_bursts, arrival_events=events * 2)
    assert_same_rows(
        bursts_df, [("rig", make_timestamp(), make_timestamp(seconds=600), 3)]
    )


def test_delivery_is_late_only_when_delay_exceeds_ten_minutes(run):
    events = [
        make_notification(i, delivered_at=make_timestamp(minutes=10, microseconds=i))
        for i in (0, 1)
    ]
    deliveries_df = run(arrivals.stream_first_deliveries, arrival_events=events)
    assert_same_rows(deliveries_df.select("event_id", "late"), [(0, False), (1, True)])


def test_hourly_window_start_is_inclusive(run):
    events = [
        make_notification(i, event_time=make_timestamp(hours=1, microseconds=i))
        for i in (-1, 0, 1)
    ]
    rates_df = run(arrivals.stream_arrival_rates, arrival_events=events)
    expected = [(make_timestamp(), 1), (make_timestamp(hours=1), 2)]
    assert_same_rows(rates_df.select("window_start", "notices"), expected)


def test_call_ending_exactly_at_timeout_does_not_time_out(run):
    log = [make_log_record(run_id, "received", run_id=run_id) for run_id in (0, 1)]
    log += [
        make_log_record(
            5 + i, run_id=i, logged_at=make_timestamp(minutes=10, seconds=i)
        )
        for i in (0, 1)
    ]
    calls_df = run(log_monitors.stream_call_durations, ingest_log=log)
    expected = [("processed", 600_000), ("timed_out", None)]
    assert_same_rows(calls_df.select("outcome", "duration_ms"), expected)


def test_outliers_require_five_specimens_nonzero_mad_and_score_above_threshold(run):
    rows = pulls(4.82, 9, 10, 10, 10, 11, 15.2, extrusion_id="spread of 1")
    rows += pulls(10, 10, 10, 10, 99, extrusion_id="no spread")
    rows += pulls(9, 10, 11, 99, extrusion_id="too few")
    outliers_df = run(process_control.specimen_outliers, specimen_results=rows)
    assert_same_rows(
        outliers_df.select("max_stress_mpa", "score"), [(15.2, 0.6745 * 5.2)]
    )


def test_cusum_resets_after_exceeding_four(run):
    # The mean is 10 and the standard deviation is 1, so a day at 7.5 adds 2.5 - 0.5 to the CUSUM.
    rows = pulls(12.4, 12.5, 10.7, 12.5, 9.5, 10.5, *[10] * 29)
    rows += [pulls(x, day=day)[0] for day, x in enumerate([7.6, 7.5, 9.3, 7.5], 1)]
    drift_df = run(process_control.strength_drift_cusum, specimen_results=rows).orderBy(
        "test_date"
    )
    cusums, alarms = zip(*drift_df.select("cusum", "alarm").collect())
    assert cusums == pytest.approx((0, 1.9, 3.9, 4.1, 2))
    assert alarms == (False, False, False, True, False)


def test_control_chart_baseline_requires_ten_values_in_last_ninety_days(run):
    rows = pulls(*[9, 11] * 5) + pulls(1, day=90) + pulls(1, day=91)
    chart_df = run(process_control.strength_control_chart, specimen_results=rows)
    expected = [(0, "no_baseline"), (10, "low"), (1, "no_baseline")]
    assert_same_rows(chart_df.select("baseline_n", "verdict"), expected)


def test_rankings_require_five_specimens_use_lower_median_and_break_ties_by_id(run):
    toughness = {"A": [1, 2, 3, 9, 9, 9], "B": [3] * 5, "C": [9] * 4, "D": [4] * 5}
    rows = [
        specimen(pellet_id=p, toughness_mpa=float(x))
        for p in toughness
        for x in toughness[p]
    ]
    ranked_df = run(rankings.toughest_pellets_by_month, specimen_results=rows)
    assert_same_rows(
        ranked_df.select("place", "pellet_id"), [(1, "D"), (2, "A"), (3, "B")]
    )


def test_pareto_frontier_keeps_ties_and_excludes_dominated_films(run):
    films = {
        "twin 1": (10, 50.0),
        "twin 2": (10, 50.0),
        "shorter": (10, 49.0),
        "long": (9, 51.0),
    }
    rows = [
        pulls(x, extrusion_id=film, break_pct=y)[0] for film, (x, y) in films.items()
    ]
    frontier_df = run(rankings.strength_elongation_frontier, specimen_results=rows * 5)
    assert_same_rows(
        frontier_df.select("extrusion_id"), [("twin 1",), ("twin 2",), ("long",)]
    )


def test_streak_requires_three_failures_with_no_success_in_between(run):
    kinds = ("failed", "failed", "processed", "failed", "skipped", "failed", "failed")
    log = [make_log_record(log_id, kind) for log_id, kind in enumerate(kinds)]
    streaks_df = run(ingest_log.ingest_failure_streaks, ingest_log=log * 2)
    assert_same_rows(
        streaks_df.select("first_log_id", "failures", "recovered_at"), [(3, 3, None)]
    )


def test_failure_causes_distinguish_tracebacks_but_group_retries(run):
    # These error messages are synthetic.
    traceback = 'Traceback (most recent call last):\n  File "job.py", line {}\n{}'
    messages = [
        traceback.format(*args)
        for args in ((7, "KeyError"), (8, "KeyError"), (7, "OSError"))
    ]
    messages += ["timeout\n try 1", "timeout\n try 1\n try 2"]
    log = [
        make_log_record(i, "failed", error_text=message)
        for i, message in enumerate(messages)
    ]
    causes_df = run(ingest_log.failure_causes, ingest_log=log)
    expected = [
        (traceback.format("#", "KeyError"), 2),
        (traceback.format("#", "OSError"), 1),
    ]
    assert_same_rows(
        causes_df.select("cause", "failures"), [*expected, ("timeout\n try #", 2)]
    )


def test_future_date_check_allows_one_day_after_load_but_not_two(run):
    timestamps = (
        datetime(2025, 3, 10, 23, 59),
        datetime(2025, 3, 11),
        datetime(2025, 10, 3),
    )
    rows = [specimen(timestamp_start=tested_at) for tested_at in timestamps]
    loads_df = run(plausibility.future_test_dates, specimen_results=rows)
    assert_same_rows(loads_df.select("future_tests", "swappable"), [(2, 1)])


def test_implausible_values_violate_matching_rule_and_boundary_values_pass(run):
    cases = [
        ({"max_stress_mpa": -17.1}, "max_stress_mpa"),
        ({"break_pct": math.inf}, "break_pct"),
        ({"youngs_modulus_mpa": math.nan}, "youngs_modulus_mpa"),
        ({"sample_thickness_mm": 0.0}, "sample_thickness_mm"),
        ({"relative_humidity_pct": -math.inf}, "humidity_pct"),
        ({"offset_yield_mpa": 17.2}, "yield_over_strength"),
        ({"offset_yield_mpa": 17.1, "relative_humidity_pct": 100.0}, None),
        ({"max_stress_mpa": None, "relative_humidity_pct": 0.0}, None),
    ]
    rows = [specimen(sample=i, **overrides) for i, (overrides, _) in enumerate(cases)]
    violations_df = run(plausibility.implausible_measurements, specimen_results=rows)
    expected = [(i, rule) for i, (_, rule) in enumerate(cases) if rule]
    assert_same_rows(violations_df.select("sample", "rule"), expected)


def test_consecutive_and_duplicate_samples_produce_no_gap(run):
    rows = [specimen(sample=sample) for sample in (1, 2, 2, 4, 8)]
    gaps_df = run(results.sample_sequence_gaps, specimen_results=rows)
    assert_same_rows(gaps_df.select("gap_from", "gap_to"), [(3, 3), (5, 7)])


def test_typo_requires_similar_id_with_three_times_as_many_files(run):
    file_counts = {"PX100": 6, "PX10": 2, "QX100": 3, "PX1": 1}
    rows = [
        specimen(pellet_id=p, source_file=f"{n}.csv")
        for p in file_counts
        for n in range(file_counts[p])
    ]
    typos_df = run(identifiers.pellet_id_typos, specimen_results=rows)
    assert_same_rows(typos_df, [("PX10", 2, "PX100", 6)])


def test_log_record_at_exact_load_time_matches_that_load(run):
    cases = [
        (0, datetime(2025, 3, 12)),
        (0, datetime(2025, 3, 13)),
        (0, datetime(2025, 3, 3)),
    ]
    cases += [(1, datetime(2025, 3, 12))]
    rows = [
        specimen(processed_at=make_timestamp(days=d), timestamp_start=tested_at)
        for d, tested_at in cases
    ]
    log = [
        make_log_record(7, logged_at=make_timestamp(days=1)),
        make_log_record(6, logged_at=make_timestamp(days=-1)),
    ]
    lineage_df = run(lineage.trace_loads_to_runs, specimen_results=rows, ingest_log=log)
    expected = [(3, None, 1), (1, 7, 0)]
    assert_same_rows(
        lineage_df.select("specimens", "log_id", "doubtful_dates"), expected
    )


def test_anisotropy_requires_three_values_per_direction_and_difference_above_two_standard_errors(
    run,
):
    # Three values spaced 1 apart in each direction give a standard error of 0.816.
    md_strengths = {
        "beyond": (10.7, 11.7, 12.7),
        "within": (10.6, 11.6, 12.6),
        "too few": (20, 21, 0),
    }
    rows = [
        row
        for film in md_strengths
        for row in pulls(*md_strengths[film], extrusion_id=film)
    ]
    rows += [
        row
        for f in md_strengths
        for row in pulls(9, 10, 11, extrusion_id=f, test_direction="TD")
    ]
    anisotropy_df = run(summaries.direction_anisotropy, specimen_results=rows)
    strengths_df = anisotropy_df.where("column_name = 'max_stress_mpa'")
    expected = [("beyond", 1.17, True), ("within", 1.16, False)]
    assert_same_rows(strengths_df.select("extrusion_id", "ratio", "differs"), expected)


def test_repeatability_requires_two_films_and_more_specimens_than_films(run):
    rows = pulls(9, 11, extrusion_id="A") + pulls(13, extrusion_id="B")
    rows += pulls(9, 11, pellet_id="one film")
    rows += [specimen(pellet_id="one each", extrusion_id=film) for film in "AB"]
    repeatability_df = run(summaries.extrusion_repeatability, specimen_results=rows)
    assert_same_rows(repeatability_df, [("P1", "MD", 2, 3, 2.0, 6.0, 3.0)])


def test_humidity_regression_requires_ten_readings_between_zero_and_one_hundred(run):
    readings = {"ten": [0, 100] * 5 + [100.1, -0.1], "nine": [0, 50, 100] * 3}
    rows = [
        specimen(
            pellet_id=pellet,
            relative_humidity_pct=float(x),
            youngs_modulus_mpa=500.0 - 2 * x,
        )
        for pellet in readings
        for x in readings[pellet]
    ]
    regression_df = run(summaries.humidity_sensitivity, specimen_results=rows)
    assert_same_rows(regression_df, [("ten", "MD", 10, -2.0, 400.0, -1.0)])


def test_summaries_include_zero_and_negative_values_but_exclude_infinity(run):
    rows = pulls(-3, 0, 3, math.inf) + pulls(5, pellet_id="P2", extrusion_id="E2")
    expected = [(3, 0.0, 3.0), (1, 5.0, None)]
    strength_filter = "column_name = 'max_stress_mpa'"
    extrusion_stats_df = run(
        summaries.extrusion_statistics, specimen_results=rows
    ).where(strength_filter)
    assert_same_rows(extrusion_stats_df.select("n", "mean", "sd"), expected)
    pellet_stats_df = run(strength.stream_pellet_statistics, specimen_results=rows)
    assert_same_rows(pellet_stats_df.select("n", "mean", "sd"), expected)
    total_df = run(summaries.pellet_property_rollup, specimen_results=rows).where(
        "grain = 'total'"
    )
    assert_same_rows(
        total_df.select("specimens", "reports", "mean_strength"), [(5, 1, 1.25)]
    )
    profile_df = run(results.profile_results, specimen_results=rows).where(
        strength_filter
    )
    assert_same_rows(
        profile_df.select("non_finite", "not_positive", "max_value"), [(1, 2, 5.0)]
    )


def test_load_delay_treats_zero_as_non_negative_and_uses_lower_median(run):
    tested_at = make_timestamp().replace(tzinfo=None)
    rows = [
        specimen(
            source_file=str(delay),
            timestamp_start=tested_at,
            processed_at=make_timestamp(seconds=delay),
        )
        for delay in (-0.5, 0, 10.9, 20, 30)
    ]
    delays_df = run(results.test_to_load_delay, specimen_results=rows)
    assert_same_rows(delays_df, [("2025-03", 5, 0, 1, 10, 30, 30)])


def test_rolling_failure_rate_includes_six_preceding_days(run):
    kind_by_day = {0: "failed", 6: "processed", 7: "processed"}
    log = [
        make_log_record(day, kind, logged_at=make_timestamp(days=day))
        for day, kind in kind_by_day.items()
    ]
    health_df = run(ingest_log.ingest_daily_health, ingest_log=log).orderBy("log_date")
    assert [row.failure_rate_7d for row in health_df.collect()] == [1.0, 0.5, 0.0]


def test_log_records_are_deduplicated_and_timestamp_ties_use_highest_id(run):
    log = [make_log_record(1, rows_inserted=2, entry_point="backfill")] * 2
    log += [make_log_record(2, "failed", entry_point="backfill")]
    runs_df = run(ingest_log.backfill_run_history, ingest_log=log)
    assert_same_rows(runs_df, [(0, make_timestamp(), make_timestamp(), 1, 1, 2, False)])
    status_df = run(log_monitors.stream_file_status, ingest_log=log)
    assert_same_rows(
        status_df.select("status", "attempts", "failures"), [("failed", 2, 1)]
    )
    rows = [specimen(), specimen(), specimen(source_file="unlogged")]
    mismatches_df = run(
        reconciliation.reconcile_log_with_results, ingest_log=log, specimen_results=rows
    )
    assert_same_rows(mismatches_df, [("unlogged", 0, 0, 1, 1)])


def test_ties_resolve_to_max_source_file_and_min_pellet_id(run):
    loads = [
        ("x/a", "P2", "E1"),
        ("y/a", "P1", "e1"),
        ("b", "P1", "E2"),
        ("b", " p1", "E2"),
    ]
    rows = [specimen(source_file=f, pellet_id=p, extrusion_id=e) for f, p, e in loads]
    collisions_df = run(copies.archive_name_collisions, specimen_results=rows)
    assert_same_rows(collisions_df, [("a", 2, "y/a", 1)])
    conflicts_df = run(identifiers.extrusion_pellet_conflicts, specimen_results=rows)
    assert_same_rows(
        conflicts_df, [("E1", "P1", 1, 0.5, "P1"), ("E1", "P2", 1, 0.5, "P1")]
    )


def test_sample_reloaded_after_removal_starts_new_version(run):
    loads = [(0, 1, ""), (1, 1, ""), (2, 2, ""), (3, 1, ""), (4, 1, "retest")]
    rows = [
        specimen(processed_at=make_timestamp(days=d), sample=s, notes=n)
        for d, s, n in loads
    ]
    versions_df = run(history.specimen_revision_history, specimen_results=rows).where(
        "sample = 1"
    )
    expected = [(1, 2, "removed"), (2, 1, "changed"), (3, 1, None)]
    assert_same_rows(versions_df.select("version_no", "loads", "ended_by"), expected)


def test_prefixes_are_case_sensitive_and_extensions_are_case_insensitive(run):
    verdicts = {
        "inbox/a.CSV": "accepted",
        "Inbox/a.csv": "outside_watch",
        "": "invalid",
    }
    verdicts |= {"inbox/a.csv ": "not_csv", "failed/a.csv": "already_moved"}
    events = [make_notification(1, name=name) for name in verdicts]
    triaged_df = run(backlog.triage_arrival_events, arrival_events=events)
    assert_same_rows(triaged_df.select("name", "verdict"), verdicts.items())
    assert run(stages.filter_valid_events, arrival_events=events).count() == 4
    assert run(stages.filter_watch_scope, arrival_events=events).count() == 1

    objects = [
        {"name": name, "updated_at": make_timestamp(), "content": b"x"}
        for name in verdicts
    ]
    pending_df = run(backlog.scan_waiting_reports, bucket_objects=objects)
    assert_same_rows(pending_df.select("base_name", "size_bytes"), [("a.CSV", 1)])
    duplicates_df = run(copies.duplicate_report_contents, bucket_objects=objects)
    assert_same_rows(
        duplicates_df.select("original", "copies"), [("failed/a.csv", 2)] * 2
    )
