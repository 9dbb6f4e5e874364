"""Detect physically implausible values using only the results table."""

import math
import sys
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.frames import named_struct
from gaugebook.functions.clock import utc_date
from gaugebook.functions.numbers import all_positive
from gaugebook.schema import LOAD_KEY, PROPERTY_COLUMNS
from gaugebook.sources import lab


class Rule(NamedTuple):
    """A range check on a SQL expression over a specimen's measurements.

    The rule is skipped unless every column in `needs` is finite and positive. Nulls always pass.
    """

    quantity: str
    low: float
    high: float
    needs: tuple[str, ...] = ()

    def value(self) -> Column:
        quantity = F.expr(self.quantity)
        return F.when(all_positive(*self.needs), quantity) if self.needs else quantity


def _ratio_rule(*columns: str, low: float, high: float, factor: int = 1) -> Rule:
    return Rule(f"{factor} * {' / '.join(columns)}", low, high, needs=columns)


_FINITE_POSITIVE_RANGE = math.ulp(0.0), sys.float_info.max

RULES = {
    **{
        name: Rule(name, *_FINITE_POSITIVE_RANGE)
        for name in (*PROPERTY_COLUMNS, "sample_thickness_mm")
    },
    "humidity_pct": Rule("relative_humidity_pct", 0.0, 100.0),
    # Yield stress cannot exceed maximum stress.
    "yield_over_strength": _ratio_rule(
        "offset_yield_mpa", "max_stress_mpa", low=0.0, high=1.0
    ),
    # The area under the stress-strain curve cannot exceed that of its bounding rectangle.
    "curve_fullness": _ratio_rule(
        "toughness_mpa", "max_stress_mpa", "break_pct", low=0.0, high=1.0, factor=100
    ),
    # Stress is load over cross-section, so a thickness in the wrong unit gives an invalid width.
    "implied_width_mm": _ratio_rule(
        "max_load_n", "max_stress_mpa", "sample_thickness_mm", low=4.0, high=50.0
    ),
}


def find_rule_violations(
    results: DataFrame, rules: Mapping[str, Rule] = RULES
) -> DataFrame:
    """Return one row per specimen and violated rule."""
    checks = (
        named_struct(
            rule=F.lit(name),
            value=rule.value(),
            low=F.lit(rule.low),
            high=F.lit(rule.high),
        )
        for name, rule in rules.items()
    )
    rule_values = results.select(*LOAD_KEY, "sample", F.inline(F.array(*checks)))
    return rule_values.where("value NOT BETWEEN low AND high")


def broken_rules(rules: Mapping[str, Rule] = RULES) -> Column:
    """Return the names of the rules a specimen violates, sorted ascending and comma-separated."""
    sorted_rules = sorted(rules.items())
    return F.concat_ws(
        ",",
        *(
            F.when(~rule.value().between(rule.low, rule.high), name)
            for name, rule in sorted_rules
        ),
    )


def implausible_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return impossible or inconsistent measurements, such as those caused by unit errors."""
    return find_rule_violations(lab.specimen_results(spark, data_dir))


def find_future_tests(results: DataFrame) -> DataFrame:
    """Return loads with tests dated more than a day after the load, beyond any time zone offset.

    `swappable` counts the tests that are no longer in the future when day and month are swapped.
    This detects misparsed dates even if the archived report no longer exists.
    """
    test_date = F.col("timestamp_start").cast("date")
    max_date = F.date_add(utc_date("processed_at"), 1)
    day = F.day(test_date)
    swapped_date = F.when(
        day <= 12, F.make_date(F.year(test_date), day, F.month(test_date))
    )
    return (
        results.where(test_date > max_date)
        .groupBy(*LOAD_KEY)
        .agg(
            F.count("*").alias("future_tests"),
            F.count_if(swapped_date <= max_date).alias("swappable"),
            F.max("timestamp_start").alias("last_test"),
        )
    )


def future_test_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loads containing tests dated more than a day after the load date."""
    return find_future_tests(lab.specimen_results(spark, data_dir))
