"""The monthly feature panel: spreads, changes and the share price trend, derived from the monthly levels.

The levels have no gaps, so a lag of ``n`` rows is exactly ``n`` calendar months.
"""

from collections.abc import Iterable, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.functions.numeric import round_float_noise
from macrotide.operators.sequences import rolling_mean, ordered_window
from macrotide.settings import DEFAULT_SIGNALS, SignalSettings
from macrotide.vocabulary import ECONOMY_KEYS

TREND_MONTHS = 10

# Rates and their changes are in percentage points, dsp6 is in basis points, and ratios are in percent.
FORMULAS = {
    "spr": "y10 - if(spread_source = 'business_day', ff_bd, ff)",
    "y2ff": "y2 - ff",
    "ffgap": "ff - lr_ff",
    "d6_ff": "ff - ff_before",
    "d6_10": "y10 - y10_before",
    "eq6": "(try_divide(spx, spx_before) - 1) * 100",
    "dsp6": "(baa - baa_before) * 100",
    "claims3": "claims - claims_3m_ago",
    "ff12": "ff - ff_12m_ago",
    "y1012": "y10 - y10_12m_ago",
    "baa12": "baa - baa_12m_ago",
    "usd12": "(try_divide(usd, usd_12m_ago) - 1) * 100",
}
SEASON_AXES = ("d6_ff", "d6_10")
PHASE_AXES = ("eq6", "dsp6")

# The setting that controls the lag of each ``<level>_before`` column. Axis names stay the same for any lag.
WINDOW_SETTING_BY_LEVEL = {
    "ff": "season_window",
    "y10": "season_window",
    "spx": "phase_window",
    "baa": "phase_window",
}
_FIXED_LOOKBACKS = {3: ("ff", "y10", "claims"), 12: ("ff", "y10", "baa", "usd")}


def with_settings(
    df: DataFrame, settings: SignalSettings = DEFAULT_SIGNALS
) -> DataFrame:
    """Add each setting as a literal column for formulas and rules to reference."""
    return df.withColumns(
        {name: F.lit(value) for name, value in asdict(settings).items()}
    )


def feature_columns(names: Iterable[str]) -> dict[str, Column]:
    """Return column expressions for the named formulas."""
    return {name: round_float_noise(FORMULAS[name]) for name in names}


def add_axes(
    levels: DataFrame, axes: Iterable[str], settings: SignalSettings = DEFAULT_SIGNALS
) -> DataFrame:
    """Add the settings and the axes of one cycle, for callers that do not need the full panel."""
    with_lags = derive_columns(
        with_settings(levels, settings),
        window_lookbacks(levels, settings, ECONOMY_KEYS),
    )
    return derive_columns(with_lags, feature_columns(axes))


def monthly_panel(
    levels: DataFrame,
    settings: SignalSettings = DEFAULT_SIGNALS,
    keys: Sequence[str] = ECONOMY_KEYS,
) -> DataFrame:
    """Add all feature columns to the monthly levels."""
    window = ordered_window(keys)
    fixed_lookbacks = {
        f"{level}_{months}m_ago": F.lag(level, months).over(window)
        for months, level_names in _FIXED_LOOKBACKS.items()
        for level in level_names
    }
    with_lags = derive_columns(
        levels,
        fixed_lookbacks | window_lookbacks(levels, settings, keys),
        trend=rolling_mean("spx", window, TREND_MONTHS),
        spread_source=F.lit(settings.spread_source),
    )
    panel = with_lags.select(
        *levels.columns,
        *alias_columns(feature_columns(FORMULAS)),
        "ff_3m_ago",
        "y10_3m_ago",
        *alias_columns(sma10=round_float_noise("trend")),
    )
    return derive_columns(
        panel, spxgap=round_float_noise("(try_divide(spx, sma10) - 1) * 100")
    )


def window_lookbacks(
    levels: DataFrame, settings: SignalSettings, keys: Sequence[str]
) -> dict[str, Column]:
    """Return lag expressions for each level's value at the start of its season or phase lookback window."""
    window = ordered_window(keys)
    return {
        f"{level}_before": F.lag(level, getattr(settings, setting_name)).over(window)
        for level, setting_name in WINDOW_SETTING_BY_LEVEL.items()
        if level in levels.columns
    }
