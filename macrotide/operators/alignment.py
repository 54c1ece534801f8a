"""Time-series joins and alignment that avoid comparing every pair of rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.functions.months import month_index
from macrotide.operators.sequences import forward_fill, ordered_window

_DAY_SLOTS_PER_MONTH = 31
TERMS_PER_PASS = 4
# Interval joins clamp year buckets to this range, so an end date in 9999 does not explode into thousands of rows.
_FIRST_YEAR, _LAST_YEAR = 1900, 2100
_ROWS_PER_COLUMN, _CELLS_PER_PARTITION = 256, 16


def asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its ``time_col``.

    The right columns are null if there is no match. ``right`` must have one row per key and time.
    Both sides are unioned and sorted once, which avoids the cost of an inequality join.
    """
    value_cols = [name for name in right.columns if name not in (*keys, time_col)]
    lookups = right.select(
        *keys, time_col, *alias_columns(_match=F.struct(*value_cols), _is_left="false")
    )
    unioned = derive_columns(left, _is_left="true").unionByName(
        lookups, allowMissingColumns=True
    )
    window = Window.partitionBy(*keys).orderBy(time_col, "_is_left")
    return (
        derive_columns(unioned, _match=forward_fill("_match", window))
        .filter("_is_left")
        .select(*left.columns, "_match.*")
    )


def sum_aligned(
    terms: DataFrame,
    keys: Sequence[str],
    time_col: str,
    passes: int,
    n_partitions: int | None = None,
) -> DataFrame:
    """Sum each key's forward-filled series at every timestamp, starting once all of them have a value.

    Each row of ``terms`` is one ``value`` of the series at ``position`` (0 to ``n_terms - 1``) within its key.
    This is a tree aggregation: each pass sums adjacent series in groups of ``TERMS_PER_PASS`` and feeds the
    sums to the next pass, so a task holds only a few series regardless of how many terms a key has.
    ``passes`` must be large enough to leave a single series. Spark chooses ``n_partitions`` if it is not given.
    """
    slots = range(TERMS_PER_PASS)
    group_keys = [*keys, "position"]
    for _ in range(passes):
        grouped = derive_columns(
            terms,
            slot=f"position % {TERMS_PER_PASS}",
            position=f"position div {TERMS_PER_PASS}",
        )
        partitioned = (
            grouped.repartition(n_partitions, *group_keys)
            if n_partitions
            else grouped.repartition(*group_keys)
        )
        pivoted = partitioned.groupBy(*group_keys, "n_terms", time_col).agg(
            *alias_columns(
                {
                    f"slot_{slot}": f"max(case when slot = {slot} then value end)"
                    for slot in slots
                }
            )
        )
        window = ordered_window(group_keys, time_col)
        aligned = derive_columns(
            pivoted,
            {f"slot_{slot}": forward_fill(f"slot_{slot}", window) for slot in slots},
        )
        total_sql = " + ".join(
            f"if(position * {TERMS_PER_PASS} + {slot} < n_terms, slot_{slot}, 0)"
            for slot in slots
        )
        sums = aligned.select(
            *group_keys,
            time_col,
            *alias_columns(
                value=total_sql, n_terms=f"ceil(n_terms / {TERMS_PER_PASS})"
            ),
        )
        terms = sums.filter("value is not null")
    return terms.select(*keys, time_col, "value")


def value_months_before(
    value_col: str, keys: Sequence[str], time_col: str, months: int
) -> Column:
    """Return the key's latest value dated at least ``months`` calendar months earlier, with no lookback limit.

    Dates are mapped to an index with 31 slots per month, so a fixed range offset equals a whole
    number of months. A day that does not exist in the earlier month sorts after that month's last day.
    """
    slot = month_index(time_col) * _DAY_SLOTS_PER_MONTH + F.dayofmonth(time_col)
    window = ordered_window(keys, slot).rangeBetween(
        Window.unboundedPreceding, -months * _DAY_SLOTS_PER_MONTH
    )
    return F.last(value_col).over(window)


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Inner join each point to the intervals with the same key that contain it, bounds inclusive.

    Intervals are exploded into one row per overlapping year, and the year is added to the join key. This limits
    comparisons to the point's own year and spreads hot keys across years. Null or reversed bounds match nothing.
    """

    def clamp_year(date_col: str) -> str:
        return f"least(greatest(year({date_col}), {_FIRST_YEAR}), {_LAST_YEAR})"

    by_year = derive_columns(
        intervals.filter(f"{start_col} <= {end_col}"),
        _year=f"explode(sequence({clamp_year(start_col)}, {clamp_year(end_col)}))",
    )
    joined = derive_columns(points, _year=clamp_year(time_col)).join(
        by_year, [*keys, "_year"]
    )
    return joined.filter(f"{time_col} between {start_col} and {end_col}").drop("_year")


def pair_on_grid(
    left: DataFrame, left_key: Sequence[str], right: DataFrame, right_key: Sequence[str]
) -> DataFrame:
    """Cross join ``left`` and ``right``, partitioned by grid ``cell``, for results that need one row per pair.

    Left rows are hashed to grid rows and right rows to grid columns, so each pair is joined in exactly one cell.
    ``right`` should be the side with narrower rows, and is counted eagerly. The grid has just enough columns to keep
    cells small, so each left row is replicated once per few hundred right rows. Neither side is broadcast.
    """
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grid_cols = right.count() // _ROWS_PER_COLUMN + 1
    grid_rows = math.ceil(_CELLS_PER_PARTITION * n_partitions / grid_cols)

    def assign_cells(
        df: DataFrame,
        key: Sequence[str],
        hash_axis: tuple[int, int],
        replica_axis: tuple[int, int],
    ) -> DataFrame:
        (n_buckets, bucket_stride), (n_replicas, replica_stride) = (
            hash_axis,
            replica_axis,
        )
        first_cell = f"pmod(xxhash64({', '.join(key)}), {n_buckets}) * {bucket_stride}"
        cells = f"explode(sequence({first_cell}, {first_cell} + {(n_replicas - 1) * replica_stride}, {replica_stride}))"
        return derive_columns(df, cell=cells).repartition(n_partitions, "cell")

    row_axis = (grid_rows, grid_cols)
    col_axis = (grid_cols, 1)
    return assign_cells(left, left_key, row_axis, col_axis).join(
        assign_cells(right, right_key, col_axis, row_axis).hint("merge"), "cell"
    )
