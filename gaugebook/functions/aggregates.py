"""Means and standard deviations that are exact for constant groups.

Summing and merging doubles introduces floating-point rounding errors. These are harmless until a
result is compared with zero or used as a divisor, as with the variance of a constant group.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_equal(name: str) -> Column:
    """Return whether all values in a group are equal, or null if it has no values."""
    return F.expr(f"min({name}) = max({name})")


def mean(name: str) -> Column:
    """Return the mean of a group."""
    return F.expr(f"if(min({name}) = max({name}), min({name}), avg({name}))")


def variance(name: str) -> Column:
    """Return the sample variance of a group, or null for fewer than two values."""
    return F.expr(
        f"if(count({name}) > 1 AND min({name}) = max({name}), 0, var_samp({name}))"
    )


def sd(name: str) -> Column:
    """Return the sample standard deviation of a group, or null for fewer than two values."""
    return F.sqrt(variance(name))


def summary(name: str) -> list[Column]:
    """Return the report footer statistics: n, mean, sd, min_value and max_value."""
    return [
        F.count(name).alias("n"),
        mean(name).alias("mean"),
        sd(name).alias("sd"),
        F.min(name).alias("min_value"),
        F.max(name).alias("max_value"),
    ]


def total(value: Column | str) -> Column:
    """Return the sum of a group, or 0 if it has no values."""
    return F.coalesce(F.sum(value), F.lit(0))
