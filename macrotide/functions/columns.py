"""Helpers for aliasing and deriving columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Expression = Column | str
"""A Column or a SQL expression string, which may be a plain column name."""


def as_column(expression: Expression) -> Column:
    """Convert an expression to a Column."""
    return F.expr(expression) if isinstance(expression, str) else expression


def alias_columns(
    expressions: Mapping[str, Expression] | None = None, /, **named_exprs: Expression
) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg``: ``alias_columns(n="count(*)")``."""
    return [
        F.expr(f"{value} as `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in {**(expressions or {}), **named_exprs}.items()
    ]


def derive_columns(
    df: DataFrame,
    expressions: Mapping[str, Expression] | None = None,
    /,
    **named_exprs: Expression,
) -> DataFrame:
    """Add or replace columns in one projection: ``derive_columns(df, slope="y10 - ff")``."""
    return df.withColumns(
        {
            name: as_column(value)
            for name, value in {**(expressions or {}), **named_exprs}.items()
        }
    )
