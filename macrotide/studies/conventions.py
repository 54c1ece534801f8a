"""Sensitivity analysis of the conventions used to compute monthly rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.functions.numeric import round_float_noise
from macrotide.operators.reshaping import pivot_series
from macrotide.plans.levels import Level, get_levels
from macrotide.plans.panel import SEASON_AXES, add_axes, feature_columns
from macrotide.plans.signals import forward_fill_season, classify_season
from macrotide.settings import DEFAULT_SIGNALS, SPREAD_SOURCES, SignalSettings
from macrotide.vocabulary import ECONOMY_KEYS

PUBLISHED_SPREAD = "T10YFF"
POLICY_STEP = 0.25

# Monthly levels required by each comparison.
SPREAD_LEVELS = get_levels("ff", "ff_bd", "y10") | {
    "published": Level(PUBLISHED_SPREAD)
}
MONTH_END_LEVELS = get_levels("ff", "y10") | {
    "ff_end": Level("DFF", month_end=True),
    "y10_end": Level("DGS10", month_end=True),
}


def compare_spreads(levels_df: DataFrame) -> DataFrame:
    """Compare both monthly term spreads with the published spread, by absolute difference and curve inversion."""
    conventions_df = derive_columns(
        levels_df, spread_source=F.explode(F.lit(list(SPREAD_SOURCES)))
    )
    gaps_df = derive_columns(
        derive_columns(conventions_df, feature_columns(["spr"])),
        gap=round_float_noise("abs(spr - published)"),
    )
    return (
        gaps_df.filter("gap is not null")
        .groupBy(*ECONOMY_KEYS, *alias_columns(convention="spread_source"))
        .agg(
            *alias_columns(
                n_months="count(*)",
                median_gap="median(gap)",
                max_gap="max(gap)",
                n_disagree="count_if((spr < 0) <> (published < 0))",
            )
        )
    )


def check_published_spread(observations_df: DataFrame) -> DataFrame:
    """Reconcile the published daily spread with the ten-year yield minus the policy rate, per economy."""
    daily_df = pivot_series(
        observations_df,
        ECONOMY_KEYS,
        {"published": PUBLISHED_SPREAD, "y10": "DGS10", "ff": "DFF"},
    ).dropna()
    gaps_df = derive_columns(
        daily_df, gap=round_float_noise("abs(published - (y10 - ff))")
    )
    summary_df = gaps_df.groupBy(*ECONOMY_KEYS).agg(
        *alias_columns(
            n_days="count(*)",
            n_equal="count_if(gap = 0)",
            equal_share="count_if(gap = 0) / count(*)",
            max_gap="max(gap)",
            worst_date="min_by(observation_date, struct(-gap, observation_date))",
        )
    )
    return derive_columns(
        summary_df, worst_date="case when max_gap > 0 then worst_date end"
    )


def compare_mean_to_month_end(
    levels_df: DataFrame, settings: SignalSettings = DEFAULT_SIGNALS
) -> DataFrame:
    """Measure how rates and seasons change when month-end values are used instead of monthly means."""

    def add_season(rates_df: DataFrame) -> DataFrame:
        return forward_fill_season(
            classify_season(add_axes(rates_df, SEASON_AXES, settings))
        )

    month_end_df = derive_columns(
        add_season(levels_df),
        season_by_mean="season",
        ff_gap=round_float_noise("abs(ff - ff_end)"),
        y10_gap=round_float_noise("abs(y10 - y10_end)"),
        ff="ff_end",
        y10="y10_end",
    )
    return (
        add_season(month_end_df)
        .groupBy(*ECONOMY_KEYS)
        .agg(
            *alias_columns(
                n_months="count(*)",
                ff_median_gap="median(ff_gap)",
                ff_max_gap="max(ff_gap)",
                y10_median_gap="median(y10_gap)",
                n_ff_steps=F.count_if(F.col("ff_gap") >= POLICY_STEP),
                n_season_changed="count_if(not (season <=> season_by_mean))",
            )
        )
    )
