"""Defensive episodes: consecutive months in the ``reduce`` stance, with share index performance over each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import Expression, derive_columns, alias_columns
from macrotide.functions.numeric import percent_change
from macrotide.operators.sequences import ordered_window, mark_runs
from macrotide.vocabulary import ECONOMY_KEYS


def stance_episodes(
    regime: DataFrame,
    keys: Sequence[str] = ECONOMY_KEYS,
    **extra_aggregates: Expression
) -> DataFrame:
    """Return one row per episode, with any ``extra_aggregates`` computed over its months.

    The exit month is the month after the episode's last. Its price is included in the return and the
    drawdown, which is measured from the entry price, but the month is excluded from the episode length.
    """
    window = ordered_window(keys)
    with_next_month = derive_columns(
        regime,
        next_month=F.lead("month").over(window),
        next_spx=F.lead("spx").over(window),
    )
    episodes = (
        mark_runs(with_next_month, "stance", window)
        .filter("stance = 'reduce'")
        .groupBy(*keys, *alias_columns(start_month="run_start"))
        .agg(
            *alias_columns(
                exit_month="max_by(next_month, month)",
                months="count(*)",
                spx_in="min_by(spx, month)",
                spx_out="max_by(next_spx, month)",
                spx_low="min(least(spx, next_spx))",
                **extra_aggregates,
            )
        )
    )
    outcome_columns = alias_columns(
        spx_change_pct=percent_change("spx_out", "spx_in"),
        worst_drawdown_pct=percent_change("spx_low", "spx_in"),
        is_open="exit_month is null",
    )
    return episodes.select(
        *keys,
        "start_month",
        "exit_month",
        "months",
        "spx_in",
        "spx_out",
        *outcome_columns,
        *extra_aggregates,
    )
