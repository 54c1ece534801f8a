"""Calendar-month arithmetic on date expressions. A month is represented by its first day."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_month(date_expr: str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.expr(f"trunc({date_expr}, 'month')")


def month_index(date_expr: str) -> Column:
    """Return an integer index that increases by one per calendar month."""
    return F.expr(f"year({date_expr}) * 12 + month({date_expr})")


def month_diff(start: str, end: str) -> Column:
    """Count the month boundaries crossed from ``start`` to ``end``; negative if ``end`` comes first."""
    return F.expr(f"(year({end}) - year({start})) * 12 + month({end}) - month({start})")
