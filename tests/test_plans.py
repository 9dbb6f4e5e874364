"""Test the physical plans of queries that are performance-critical on large inputs."""

import re

from gaugebook.analytics.rankings import toughest_pellets_by_month
from gaugebook.analytics.summaries import humidity_sensitivity
from gaugebook.audits import results
from gaugebook.audits.records import verify_footer_statistics
from gaugebook.plans.extract import extract_specimens
from gaugebook.sources import lab
from tests.support.settings import get_executed_plan


def test_extraction_parses_once_in_single_jvm_stage(spark, odd_data):
    specimens_df = extract_specimens(spark, odd_data.path).where("sample > 1")
    for df in (specimens_df, verify_footer_statistics(spark, odd_data.path)):
        plan = get_executed_plan(df)
        assert not re.search("Exchange|Python|Arrow", plan)
        assert plan.count("makeValid") == 1
        assert plan.count("regexp_extract_all(text") == 1


def test_extraction_casts_only_selected_columns(spark, odd_data):
    plan = get_executed_plan(
        extract_specimens(spark, odd_data.path).select("break_pct")
    )
    assert "try_cast(break_pct" in plan
    assert "try_cast(toughness_mpa" not in plan


def test_watch_prefix_filter_is_pushed_down_to_scan(spark, odd_data):
    assert "StringStartsWith(name,inbox/)" in get_executed_plan(
        lab.read_inbox_reports(spark, odd_data.path)
    )


def test_analytics_use_column_pruning_and_predicate_pushdown(spark, odd_data):
    plan = get_executed_plan(humidity_sensitivity(spark, odd_data.path))
    assert "GreaterThan(youngs_modulus_mpa,0.0)" in plan
    assert "notes" not in plan


def test_rankings_apply_window_group_limit_before_shuffle(spark, odd_data):
    for query in (toughest_pellets_by_month, results.audit_specimen_sample):
        assert re.search(
            r"row_number\(\), \d+, Partial",
            get_executed_plan(query(spark, odd_data.path)),
        )
