"""Window operators over each key's time-ordered rows: forward fills, debouncing, latches and runs.

All are built on running window frames. Operators that use the same window ordering share one
shuffle and one sort, and none limits the sequence length. Aggregate the input to one row per
key and period first, so that the date range bounds the size of each window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from macrotide.functions.columns import Expression, as_column, derive_columns


def ordered_window(
    keys: Sequence[str], time_column: Column | str = "month"
) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``time_column`` ascending."""
    return Window.partitionBy(*keys).orderBy(time_column)


def expanding_window(window: WindowSpec) -> WindowSpec:
    """Return the frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Return the frame spanning the whole partition. Unlike an unordered window, it shares a pass with ordered ones."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def forward_fill(
    value: Expression, window: WindowSpec, limit: int | None = None
) -> Column:
    """Return the latest non-null value, looking back at most ``limit`` rows if a limit is given."""
    frame = (
        expanding_window(window)
        if limit is None
        else window.rowsBetween(-limit, Window.currentRow)
    )
    return F.last(as_column(value), ignorenulls=True).over(frame)


def rolling_mean(value: Expression, window: WindowSpec, length: int) -> Column:
    """Return the mean of the last ``length`` rows, including the current one, or null unless all have a value."""
    value = as_column(value)
    frame = window.rowsBetween(1 - length, Window.currentRow)
    return F.when(F.count(value).over(frame) == length, F.avg(value).over(frame))


def was_true_within(
    condition: Expression,
    window: WindowSpec,
    period_index: Column,
    lookback: Expression,
) -> Column:
    """Return whether ``condition`` was true in the last ``lookback`` periods of the integer ``period_index``.

    The current period is included. Unlike the size of a window frame, ``lookback`` may vary by key.
    """
    last_true_period = forward_fill(F.when(as_column(condition), period_index), window)
    return F.coalesce(
        period_index - last_true_period < as_column(lookback), F.lit(False)
    )


def debounce(
    df: DataFrame,
    output_column: str,
    input_column: str,
    window: WindowSpec,
    confirmations: Expression,
) -> DataFrame:
    """Add a state column that takes the value of ``input_column`` after ``confirmations`` consecutive equal values.

    Nulls neither extend nor break a streak, and a key's first non-null value is accepted immediately.
    """
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    counted = derive_columns(
        df,
        _seen=F.count(input_column).over(expanding_window(window)),
        _before=F.last(input_column, ignorenulls=True).over(preceding_frame),
    )
    streaks = derive_columns(
        counted,
        _streak_start=forward_fill(
            f"case when {input_column} <> _before then _seen end", window
        ),
    )
    is_confirmed = F.isnull("_streak_start") | (
        F.expr("_seen - _streak_start + 1") >= as_column(confirmations)
    )
    state = forward_fill(F.when(is_confirmed, F.col(input_column)), window)
    return streaks.withColumn(output_column, state).drop(
        "_seen", "_before", "_streak_start"
    )


def latch(
    df: DataFrame,
    output_column: str,
    window: WindowSpec,
    switch_on: str,
    switch_off: str,
) -> DataFrame:
    """Add a boolean state, initially false, that ``switch_on`` sets while false and ``switch_off`` resets while true.

    The recurrence has a closed form. A row matching exactly one condition sets or resets the state regardless
    of its history, a row matching both toggles it, and a row matching neither leaves it unchanged. The state is
    therefore the last set or reset value, inverted once per subsequent toggle. Neither condition may be null.
    """
    on_expr = f"({switch_on})"
    off_expr = f"({switch_off})"
    with_toggles = derive_columns(
        df,
        _flips=F.count_if(F.expr(f"{on_expr} and {off_expr}")).over(
            expanding_window(window)
        ),
    )
    with_base_state = derive_columns(
        with_toggles,
        _fixed=forward_fill(
            f"case when {on_expr} <> {off_expr} then int({on_expr}) - _flips end",
            window,
        ),
    )
    return derive_columns(
        with_base_state, {output_column: "(coalesce(_fixed, 0) + _flips) % 2 = 1"}
    ).drop("_flips", "_fixed")


def mark_runs(
    df: DataFrame, state_column: str, window: WindowSpec, time_column: str = "month"
) -> DataFrame:
    """Identify runs of consecutive rows with the same state within each key (gaps and islands).

    Adds ``run_start``, the time of the run's first row, and ``state_before_run``, which is null in
    a key's first run.
    """
    with_previous = derive_columns(
        df,
        _before=F.lag(state_column).over(window),
        _first=F.isnull(F.lag(time_column).over(window)),
    )
    run_start_expr = f"case when _first or not ({state_column} <=> _before) then struct({time_column}, _before) end"
    with_run_start = derive_columns(
        with_previous, _opening=forward_fill(run_start_expr, window)
    )
    marked = derive_columns(
        with_run_start,
        run_start=f"_opening.{time_column}",
        state_before_run="_opening._before",
    )
    return marked.drop("_before", "_first", "_opening")
