"""Fit a small iterative model to the values of each group.

A model defines the aggregates to compute over a group's values and how they update its state. This
allows two execution strategies with the same result. Groups with few distinct values, which is
nearly all of them, iterate inside one array expression after a single shuffle. Larger groups are
never collected into an array: each iteration runs as a distributed aggregation.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.distributed.groups import apply_by_group_size
from gaugebook.distributed.joins import Salting
from gaugebook.folders import materialize, release
from gaugebook.frames import named_struct

# Maximum number of distinct values per group to collect into an array (about 2 MB).
MAX_ARRAY_VALUES = 50_000


class Reducer(NamedTuple):
    """A reduction over doubles: its aggregate function, binary operator and identity element."""

    over_rows: Callable[[Column], Column]
    of_two: Callable[[Column, Column], Column]
    of_none: float


SUM = Reducer(F.sum, operator.add, 0.0)
MIN = Reducer(F.min, F.least, float("inf"))
MAX = Reducer(F.max, F.greatest, float("-inf"))


class IterativeModel(Protocol):
    """An iterative algorithm whose state is a struct with a boolean `done` field."""

    totals: dict[str, Reducer]

    def start(self, value: Column, weight: Column) -> Column:
        """Return the initial state, as an aggregate over distinct values and their frequencies."""

    def terms(self, state: Column, value: Column, weight: Column) -> dict[str, Column]:
        """Return one distinct value's contribution to each aggregate, in the order of `totals`."""

    def advance(self, state: Column, totals: Column) -> Column:
        """Return the next state."""

    def most_passes(self, distinct_count: Column) -> Column:
        """Return an upper bound on the number of iterations needed to finish."""


def fit_groups(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    model: IterativeModel,
    max_array_values: int = MAX_ARRAY_VALUES,
) -> DataFrame:
    """Return one row per group, with its keys and the fields of the model's final state."""
    value_counts = df.groupBy(*keys, value.alias("value")).agg(
        F.count("*").alias("weight")
    )
    states = apply_by_group_size(
        materialize(value_counts),
        keys,
        max_array_values,
        small=lambda counts: _fit_in_arrays(counts, keys, model),
        large=lambda counts, salting: _fit_in_passes(
            materialize(counts), salting, model
        ),
    )
    return states.select(*keys, F.inline(F.array("state")))


def _fit_in_arrays(
    value_counts: DataFrame, keys: Sequence[str], model: IterativeModel
) -> DataFrame:
    initial_totals = named_struct(
        **{name: F.lit(reducer.of_none) for name, reducer in model.totals.items()}
    )

    def run_iteration(state: Column, _: Column) -> Column:
        def accumulate(acc: Column, item: Column) -> Column:
            terms = model.terms(state, item["value"], item["weight"])
            updated = {
                name: model.totals[name].of_two(acc[name], terms[name])
                for name in terms
            }
            return named_struct(**updated)

        next_state = F.aggregate(
            "items",
            initial_totals,
            accumulate,
            lambda totals: model.advance(state, totals),
        )
        return F.when(state["done"], state).otherwise(next_state)

    iterations = F.array_repeat(F.lit(True), model.most_passes(F.size("items")))
    return (
        value_counts.groupBy(*keys)
        .agg(
            model.start(F.col("value"), F.col("weight")).alias("state"),
            F.sort_array(F.collect_list(F.struct("value", "weight"))).alias("items"),
        )
        .select(*keys, F.aggregate(iterations, "state", run_iteration).alias("state"))
    )


def _fit_in_passes(
    value_counts: DataFrame, salting: Salting, model: IterativeModel
) -> DataFrame:
    state = F.col("state")
    value = F.col("value")
    weight = F.col("weight")
    terms = model.terms(state, value, weight)
    totals = named_struct(
        **{
            name: reducer.over_rows(terms[name])
            for name, reducer in model.totals.items()
        }
    )
    next_state = F.when(state["done"], state).otherwise(
        model.advance(state, F.col("totals"))
    )

    keys = salting.keys
    states = materialize(
        value_counts.groupBy(*keys).agg(model.start(value, weight).alias("state"))
    )
    while not (active_states := states.where("NOT state.done")).isEmpty():
        group_totals = (
            salting.join(value_counts, active_states)
            .groupBy(*keys)
            .agg(totals.alias("totals"))
        )
        previous_states = states
        joined = states.join(group_totals, list(keys), "left")
        states = materialize(joined.select(*keys, next_state.alias("state")))
        release(previous_states)
    return states
