"""Reshape DataFrames between long and wide formats."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import Expression, as_column, alias_columns


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def pivot_series(
    observations: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Pivot series to wide format; ``columns`` maps each output column name to a series id.

    Returns one row per key and date on which at least one of the series has a value.
    """
    series_id = F.col("series_id")
    value = F.col("value")
    return (
        observations.filter(series_id.isin(*columns.values()) & F.isnotnull(value))
        .groupBy(*keys, "observation_date")
        .agg(
            *alias_columns(
                {
                    name: F.max(F.when(series_id == code, value))
                    for name, code in columns.items()
                }
            )
        )
    )


def stack_columns(
    df: DataFrame,
    id_columns: Sequence[str],
    label_column: str,
    value_column: str,
    columns: Mapping[Any, Expression] | Sequence[str],
) -> DataFrame:
    """Unpivot ``columns`` into rows, with names in ``label_column`` and values, including nulls, in ``value_column``.

    Unlike ``DataFrame.unpivot``, this preserves the input partitioning, so a downstream window or
    aggregation on the same keys needs no extra shuffle.
    """
    expressions = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    pairs = [
        F.named_struct(
            F.lit(label_column), F.lit(name), F.lit(value_column), as_column(expression)
        )
        for name, expression in expressions.items()
    ]
    return df.select(*id_columns, F.inline(F.array(*pairs)))


def tag_matches(
    df: DataFrame, label_column: str, conditions: Mapping[str, Expression]
) -> DataFrame:
    """Return one copy of each row per matching condition, with the condition's name in ``label_column``."""
    tags = [
        F.when(as_column(condition), F.lit(name))
        for name, condition in conditions.items()
    ]
    matching = df.filter(reduce(or_, map(as_column, conditions.values())))
    return matching.withColumn(label_column, F.explode(F.array(*tags))).filter(
        F.isnotnull(label_column)
    )
