"""Small DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named_struct(**fields: Column) -> Column:
    """Build a struct column with the keyword arguments as fields."""
    return F.struct(*(column.alias(name) for name, column in fields.items()))


def compute_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns`, but evaluate each expensive expression only once per row.

    Catalyst may inline a regular column's expression into downstream filters and lambdas, where it
    is re-evaluated per reference or per array element. It never inlines a generator's output.
    """
    other_cols = [name for name in frame.columns if name not in columns]
    return frame.select(*other_cols, F.inline(F.array(named_struct(**columns))))


def aggregate_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    aggregates: Callable[[str], list[Column]],
) -> DataFrame:
    """Apply the same aggregates to several columns, returning one row per group and `column_name`.

    Columns are unpivoted after aggregation to avoid multiplying the input rows.
    """
    results = (
        F.struct(F.lit(name).alias("column_name"), *aggregates(name))
        for name in columns
    )
    grouped = df.groupBy(*keys).agg(F.array(*results).alias("_results"))
    return grouped.select(*keys, F.inline_outer("_results"))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, so that nulls match as they do in `groupBy`."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, frames)
