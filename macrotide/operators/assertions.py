"""Building blocks for data quality checks. A check returns the failing rows, so an empty result means it passed."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.operators.resampling import mark_month_gaps
from macrotide.operators.sequences import ordered_window


def has_null(columns: Iterable[str]) -> Column:
    """Return a condition that is true if any of the given columns is null."""
    return reduce(or_, (F.isnull(name) for name in columns), F.lit(False))


def has_unaccepted_value(accepted: Mapping[str, Sequence]) -> Column:
    """Return a condition that is true if any column has a value outside its accepted values. Nulls are not flagged."""
    return reduce(
        or_,
        (~F.col(name).isin(*values) for name, values in accepted.items()),
        F.lit(False),
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``n_rows``."""
    return df.groupBy(*keys).agg(*alias_columns(n_rows="count(*)")).filter("n_rows > 1")


def find_orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``child`` whose key is missing from ``parent``. Rows with a null key column are ignored."""
    return child.dropna(subset=list(keys)).join(
        parent.select(*keys), list(keys), "left_anti"
    )


def find_missing_months(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the months missing between each key's first and last month."""
    rows_after_gaps = mark_month_gaps(monthly.select(*keys, "month"), keys).filter(
        "months_skipped > 0"
    )
    gaps = derive_columns(rows_after_gaps, back="explode(sequence(1, months_skipped))")
    return gaps.select(*keys, *alias_columns(month="add_months(month, -back)"))


def find_invalid_transitions(
    monthly: DataFrame,
    keys: Sequence[str],
    column: str,
    state: str,
    after: Sequence[str],
) -> DataFrame:
    """Return the months in ``state`` that do not directly follow one of the states in ``after``."""
    with_previous = derive_columns(
        monthly.select(*keys, "month", column),
        previous=F.lag(column).over(ordered_window(keys)),
    )
    return with_previous.filter(
        (F.col(column) == state)
        & (F.isnull("previous") | ~F.col("previous").isin(*after))
    )
