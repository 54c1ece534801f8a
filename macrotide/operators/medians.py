"""Median and median absolute deviation (MAD) aggregations."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.operators.reshaping import union_all
from macrotide.operators.sequences import ordered_window, expanding_window
from macrotide.session import materialize

_BOUNDS_AGGREGATES = {"_low": "min(_value)", "_high": "max(_value)", "_n": "count(*)"}


def compute_median_and_mad(
    df: DataFrame, keys: Sequence[str], median: Callable[[Column], Column] = F.median
) -> DataFrame:
    """Compute ``n_values``, ``observed_max``, the median ``med`` and the unscaled ``mad`` of ``value`` per key.

    Both passes share one partitioning, and each key is processed by a single task. Use this for groups whose
    size is bounded by the date range, such as one series; use ``distributed_median`` for groups of any size.
    """
    with_median = derive_columns(
        df, med=median(F.col("value")).over(Window.partitionBy(*keys))
    )
    mad = median(F.expr("abs(value - med)"))
    aggregates = alias_columns(
        n_values="count(value)", observed_max="max(value)", med="max(med)", mad=mad
    )
    return with_median.groupBy(*keys).agg(*aggregates)


def distributed_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    bins: int = 4096,
    few_keys: bool = False,
) -> DataFrame:
    """Eagerly compute the exact ``median`` of each key's non-null values, for groups too large for one task.

    Each pass builds a histogram of the current search range, then narrows the range to the bin containing the median.
    No task sorts more than ``bins + 2`` rows per group, regardless of group size. A trillion smoothly distributed
    values converge in three or four passes. ``df`` is scanned on every pass, and its keys must not be null.

    Set ``few_keys`` only if the keys come from a short fixed list, as it broadcasts the search ranges.
    """
    values = df.select(*keys, *alias_columns(_value=f"double({value})")).filter(
        "_value is not null"
    )
    pending_ranges = values.groupBy(*keys).agg(
        *alias_columns(_BOUNDS_AGGREGATES, _below="0L", _total="count(*)")
    )
    results = []
    while True:
        histogram = _build_histogram(
            values.join(
                F.broadcast(pending_ranges) if few_keys else pending_ranges, list(keys)
            ),
            keys,
            bins,
        )
        ranges = materialize(_find_median_bin(histogram, keys), "median-brackets")
        results.append(ranges.filter("median is not null").select(*keys, "median"))
        if (pending_ranges := ranges.filter("median is null")).isEmpty():
            return union_all(results)


def _build_histogram(df: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Bin the values within each key's search range, using one bin per value if there are at most ``bins``.

    Both endpoints always get their own bin, which guarantees that the range shrinks.
    """
    relative_position = "try_divide(_value / 2 - _low / 2, _high / 2 - _low / 2)"
    bin_expr = f"""case when _n <= {bins} then _value when _value = _low then -1 when _value = _high then {bins}
                     else least(floor({relative_position} * {bins}), {bins - 1}) end"""
    in_range = df.filter("_value between _low and _high")
    return in_range.groupBy(
        *keys, "_below", "_total", *alias_columns(_bin=bin_expr)
    ).agg(*alias_columns(_BOUNDS_AGGREGATES))


def _find_median_bin(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the bin containing each key's median.

    ``median`` is set only if that bin has a single distinct value or the median falls between two bins.
    """
    cumulative = derive_columns(
        histogram,
        _below=F.expr("_below - _n")
        + F.sum("_n").over(expanding_window(ordered_window(keys, "_low"))),
    )
    median_bins = cumulative.filter(
        "2 * _below <= _total and 2 * (_below + _n) >= _total"
    )
    median_expr = "case when count(*) = 2 then (min(_high) + max(_low)) / 2 when min(_low) = max(_high) then min(_low) end"
    range_aggregates = alias_columns(
        _low="min(_low)", _high="max(_high)", _n="sum(_n)", _below="min(_below)"
    )
    return median_bins.groupBy(*keys, "_total").agg(
        *range_aggregates, *alias_columns(median=median_expr)
    )
