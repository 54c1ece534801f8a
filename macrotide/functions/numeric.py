"""Numeric column expressions. A null operand or a zero divisor yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from macrotide.functions.columns import Expression, as_column


def round_float_noise(value: str) -> Column:
    """Round to nine decimal places so that floating-point error cannot affect later comparisons.

    Uses plain arithmetic because Spark's ``round`` converts each value to a string and a BigDecimal.
    Magnitudes of 2 ** 23 or more are unchanged, as a double has no precision left for a tenth decimal
    place. Adding zero normalizes -0.0 to 0.0.
    """
    return F.expr(
        f"if(abs({value}) < {2**23}, rint(({value}) * 1e9) / 1e9 + 0, {value})"
    )


def percent_change(value: Expression, base: Expression) -> Column:
    """Return the percent change from ``base`` to ``value``."""
    return (F.try_divide(as_column(value), as_column(base)) - 1) * 100
