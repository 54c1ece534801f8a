"""Provisional daily readings: what the dashboard showed on each day before its month was complete.

Recomputing the full history for every day would multiply the work by the number of months. Prior months are final,
and the state the rules need from them fits in one row. Each day's month-to-date levels are therefore joined to
that row, and the rules are evaluated as a single state transition.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.functions.numeric import round_float_noise
from macrotide.operators.sequences import ordered_window
from macrotide.plans import levels, panel, signals
from macrotide.settings import (
    DEFAULT_SIGNALS,
    DEFAULT_TIMELINE,
    SignalSettings,
    Timeline,
)
from macrotide.vocabulary import CYCLES, ECONOMY_KEYS

_FORWARD_FILLED_LEVELS = {
    name: level for name, level in levels.LEVELS.items() if level.carry_months != 0
}
_FEATURES = ("spr", "y2ff", "claims3", *panel.SEASON_AXES, *panel.PHASE_AXES)


def provisional_readings(
    observations: DataFrame,
    prices: DataFrame,
    settings: SignalSettings = DEFAULT_SIGNALS,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Return the latest regime row as of each day with market data, ignoring data dated after that day.

    ``overturned`` is true if the month's final stance differs from the reading's. ``switched`` is true if the
    stance differs from the economy's previous reading.
    """
    daily = levels.aggregate_month_to_date(
        levels.prepare_level_inputs(observations, prices)
    ).filter(F.col("month") >= timeline.panel_start)
    joined = daily.join(
        _month_opening_state(observations, prices, settings, timeline),
        [*ECONOMY_KEYS, "month"],
    )
    filled = derive_columns(
        joined,
        {
            name: f"coalesce({name}, {name}_inherited)"
            for name in _FORWARD_FILLED_LEVELS
        },
    )
    moving_avg = round_float_noise(f"(earlier_closes + spx) / {panel.TREND_MONTHS}")
    features = derive_columns(
        panel.with_settings(filled, settings),
        panel.feature_columns(_FEATURES),
        sma10=moving_avg,
    )

    is_confirmed = "phase_reading is not null and forall(recent_readings, earlier -> earlier = phase_reading)"
    cycles = derive_columns(
        signals.classify_phase(signals.classify_season(features)),
        season="coalesce(season_reading, previous_season)",
        phase=f"if({is_confirmed}, phase_reading, previous_phase)",
    )
    readings = derive_columns(
        signals.count_flags(signals.evaluate_flags(cycles)),
        stance=signals.next_stance(),
    )
    previous_stance = F.lag("stance").over(
        ordered_window(ECONOMY_KEYS, "observation_date")
    )
    return readings.select(
        *ECONOMY_KEYS,
        *alias_columns(reading_date="observation_date"),
        *("month", *CYCLES, "n_s", "n_t", "n_h", "final_stance"),
        *alias_columns(
            overturned="stance <> final_stance",
            switched=(previous_stance != F.col("stance")).eqNullSafe(True),
        ),
    )


def _month_opening_state(
    observations: DataFrame,
    prices: DataFrame,
    settings: SignalSettings,
    timeline: Timeline,
) -> DataFrame:
    """Return the state each month carries over from prior months, plus its final stance."""
    unfilled_levels = {
        f"{name}_own": replace(level, carry_months=0)
        for name, level in _FORWARD_FILLED_LEVELS.items()
    }
    monthly = levels.monthly_levels(
        observations, prices, levels.LEVELS | unfilled_levels, timeline
    )
    month_end = signals.add_stance(
        signals.build_monthly_flags(panel.monthly_panel(monthly, settings), settings)
    )

    window = ordered_window(ECONOMY_KEYS)

    def lookback_window(months: int | None) -> WindowSpec:
        return window.rowsBetween(
            Window.unboundedPreceding if months is None else -months, -1
        )

    fill_columns = {
        f"{name}_inherited": F.last(f"{name}_own", ignorenulls=True).over(
            lookback_window(level.carry_months)
        )
        for name, level in _FORWARD_FILLED_LEVELS.items()
    }
    sma_window = lookback_window(panel.TREND_MONTHS - 1)
    window_sql = f"partition by {', '.join(ECONOMY_KEYS)} order by month"
    phase_lags = [
        f"lag(phase_reading, {offset}) ignore nulls over ({window_sql})"
        for offset in range(1, settings.phase_confirm)
    ]
    state_columns = alias_columns(
        fill_columns | panel.window_lookbacks(month_end, settings, ECONOMY_KEYS),
        claims_3m_ago=F.lag("claims", 3).over(window),
        earlier_closes=F.when(
            F.count("spx").over(sma_window) == panel.TREND_MONTHS - 1,
            F.sum("spx").over(sma_window),
        ),
        previous_season=F.lag("season").over(window),
        previous_phase=F.lag("phase").over(window),
        recent_readings=f"array_compact(cast(array({', '.join(phase_lags)}) as array<string>))",
        final_stance="stance",
    )
    return month_end.select(
        *ECONOMY_KEYS,
        "month",
        *state_columns,
        *alias_columns(signals.prior_stance_columns(settings)),
    )
