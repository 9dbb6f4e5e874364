"""Test that jobs which detect reloaded files scale to any number of reloads."""

import re

import pytest

from gaugebook.folders import materialize_and_measure
from gaugebook.plans import curation
from gaugebook.plans.history import with_last_load, write_revision_history
from gaugebook.sinks.tables import create_scratch_table
from tests.support.builders import make_timestamp, make_results_df, specimen
from tests.support.compare import assert_same_rows
from tests.support.settings import get_executed_plan

FIRST = make_timestamp()
LAST = make_timestamp(days=1)
LOADS = [
    specimen(sample=1, source_file="twice.csv", processed_at=FIRST, notes="slipped"),
    specimen(sample=1, source_file="twice.csv", processed_at=LAST),
    specimen(sample=2, source_file="once.csv", processed_at=FIRST),
]


def capture_plans(func, plans: list[str]):
    def wrapper(df, *args):
        plans.append(get_executed_plan(df))
        return func(df, *args)

    return wrapper


def broadcasts_file_names(plan: str) -> bool:
    return bool(re.search(r"BroadcastExchange\nInput.*source_file", plan))


def test_curation_does_not_broadcast_reloaded_file_names(spark, monkeypatch):
    plans = []
    tables = (
        create_scratch_table(spark, "curated"),
        create_scratch_table(spark, "quarantine"),
    )
    spy = capture_plans(materialize_and_measure, plans)
    monkeypatch.setattr(curation, "materialize_and_measure", spy)
    published_df = curation.curate_results(make_results_df(spark, LOADS), *tables)
    assert_same_rows(
        published_df.select("sample", "processed_at"), [(1, LAST), (2, FIRST)]
    )
    (plan,) = plans
    assert not broadcasts_file_names(plan)


def test_revision_history_does_not_broadcast_reloaded_file_names(spark, monkeypatch):
    plans = []
    target = create_scratch_table(spark, "history")
    monkeypatch.setattr(target, "replace", capture_plans(target.replace, plans))
    history_df = write_revision_history(make_results_df(spark, LOADS), target)
    expected = [(1, FIRST, LAST), (1, LAST, None), (2, FIRST, None)]
    assert_same_rows(history_df.select("sample", "valid_from", "valid_to"), expected)
    (plan,) = plans
    assert not broadcasts_file_names(plan)


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_last_load_is_correct_even_when_bloom_filter_is_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr("gaugebook.distributed.sieve._WORDS", words)
    names = [None, *(f"twice/{number}.csv" for number in range(100))]
    load_times = FIRST, LAST, LAST, None
    reloaded = [
        specimen(source_file=name, processed_at=time)
        for name in names
        for time in load_times
    ]
    loaded_once = [
        specimen(source_file=f"once/{number}.csv") for number in range(100)
    ] * 2
    expected = [row | {"last_load": LAST} for row in reloaded]
    expected += [row | {"last_load": None} for row in loaded_once]
    assert_same_rows(
        with_last_load(make_results_df(spark, reloaded + loaded_once)), expected
    )
