"""Evaluate the signals against equity market drawdowns and forward returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.functions.months import truncate_to_month, month_diff
from macrotide.functions.numeric import round_float_noise, percent_change
from macrotide.operators.alignment import interval_join
from macrotide.operators.medians import distributed_median
from macrotide.operators.reshaping import stack_columns
from macrotide.operators.sequences import forward_fill, ordered_window, expanding_window
from macrotide.operators.versions import keep_first
from macrotide.plans.episodes import stance_episodes
from macrotide.session import materialize
from macrotide.vocabulary import (
    CORE_INDICATORS,
    CYCLES,
    ECONOMY_KEYS,
    SERIES_KEYS,
    SHARE_INDEX,
)

DECLINE_THRESHOLD_PCT = -10
SPREAD_SEARCH_MONTHS = 12
RETURN_HORIZONS = (1, 6, 12)


def find_drawdowns(
    prices: DataFrame, threshold_pct: float = DECLINE_THRESHOLD_PCT
) -> DataFrame:
    """Return each drawdown from an all-time high that reaches the threshold, with its trough and recovery dates.

    Prices are grouped by their most recent peak. A drawdown recovers when the price regains that peak.
    """
    window = ordered_window(SERIES_KEYS, "observation_date")
    with_running_max = derive_columns(
        prices.filter("value > 0"),
        peak_value=F.max("value").over(expanding_window(window)),
        next_date=F.lead("observation_date").over(window),
    )
    with_peak_date = derive_columns(
        with_running_max,
        peak_date=forward_fill(
            "case when value = peak_value then observation_date end", window
        ),
    )
    drawdowns = (
        with_peak_date.filter("value < peak_value")
        .groupBy(*SERIES_KEYS, "peak_date")
        .agg(
            *alias_columns(
                trough_date="min_by(observation_date, struct(value, observation_date))",
                recovery_date="max_by(next_date, observation_date)",
                peak_value="max(peak_value)",
                trough_value="min(value)",
            )
        )
    )
    with_metrics = derive_columns(
        drawdowns,
        drawdown_pct=round_float_noise("(trough_value / peak_value - 1) * 100"),
        days_to_recover="datediff(recovery_date, peak_date)",
    )
    return with_metrics.filter(F.col("drawdown_pct") <= threshold_pct)


def decline_protection(market_declines: DataFrame, regime: DataFrame) -> DataFrame:
    """Count the defensive months and overlapping episodes between each peak and trough of the main index.

    The entry comes from the earliest overlapping episode and the exit from the latest. Entry lag (in months) and
    price are measured relative to the peak; exit lag and price are measured relative to the trough.
    """
    stances = materialize(
        regime.select(*ECONOMY_KEYS, "month", "stance", "spx"), "stances"
    )
    episode_months = stance_episodes(stances).selectExpr(
        *ECONOMY_KEYS,
        "struct(start_month, exit_month, spx_in, spx_out) as episode",
        "explode(sequence(start_month, add_months(start_month, int(months) - 1), interval 1 month)) as month",
    )
    drawdowns = derive_columns(
        _filter_main_index(market_declines),
        since=truncate_to_month("peak_date"),
        until=truncate_to_month("trough_date"),
    )
    with_episodes = stances.join(episode_months, [*ECONOMY_KEYS, "month"], "left")
    count_exprs = {
        "n_months": "count(*)",
        "n_defensive": "count(episode)",
        "n_episodes": "count(distinct episode)",
    }
    coverage = (
        interval_join(with_episodes, drawdowns, ECONOMY_KEYS, "month", "since", "until")
        .groupBy(*ECONOMY_KEYS, "peak_date")
        .agg(
            *alias_columns(count_exprs, earliest="min(episode)", latest="max(episode)")
        )
    )
    metric_columns = alias_columns(
        {name: f"coalesce({name}, 0)" for name in count_exprs},
        entry_month="earliest.start_month",
        exit_month="latest.exit_month",
        entry_lag=month_diff("since", "earliest.start_month"),
        exit_lag=month_diff("until", "latest.exit_month"),
        entry_vs_peak_pct=percent_change("earliest.spx_in", "peak_value"),
        exit_vs_trough_pct=percent_change("latest.spx_out", "trough_value"),
    )
    with_coverage = drawdowns.join(coverage, [*ECONOMY_KEYS, "peak_date"], "left")
    return with_coverage.select(
        *ECONOMY_KEYS, "peak_date", "trough_date", "drawdown_pct", *metric_columns
    )


def spread_peak_timing(market_declines: DataFrame, levels: DataFrame) -> DataFrame:
    """Find the month in which the credit spread peaked within a year before or after each main index trough."""
    trough_offsets = _filter_main_index(market_declines).select(
        *ECONOMY_KEYS,
        "peak_date",
        *alias_columns(
            trough_month=truncate_to_month("trough_date"),
            step=F.explode(
                F.sequence(F.lit(-SPREAD_SEARCH_MONTHS), F.lit(SPREAD_SEARCH_MONTHS))
            ),
        ),
    )
    candidates = derive_columns(
        trough_offsets, month="add_months(trough_month, step)"
    ).join(
        levels.select(*ECONOMY_KEYS, "month", "baa"), [*ECONOMY_KEYS, "month"], "left"
    )
    return keep_first(
        candidates, [*ECONOMY_KEYS, "peak_date"], [F.desc_nulls_last("baa"), "step"]
    ).selectExpr(
        *ECONOMY_KEYS,
        "peak_date",
        "trough_month",
        "nvl2(baa, month, null) as spread_peak_month",
        "baa as spread_peak",
        "nvl2(baa, step, null) as offset_months",
        "nvl2(baa, abs(step) <= 3, null) as within_three",
    )


def compute_composite_at_turning_points(
    market_declines: DataFrame, monitor: DataFrame
) -> DataFrame:
    """Sum the five core indicator scores at each peak and trough, six months before the peak and six after the trough."""
    scores = (
        monitor.filter(F.col("indicator").isin(*CORE_INDICATORS))
        .groupBy(*ECONOMY_KEYS, "month")
        .agg(*alias_columns(n_scores="int(count(score))", total="int(sum(score))"))
    )
    peak_month = truncate_to_month("peak_date")
    trough_month = truncate_to_month("trough_date")
    reference_months = {
        "before_peak": F.add_months(peak_month, -6),
        "peak": peak_month,
        "trough": trough_month,
        "after_trough": F.add_months(trough_month, 6),
    }
    turning_points = stack_columns(
        _filter_main_index(market_declines),
        [*ECONOMY_KEYS, "peak_date"],
        "moment",
        "month",
        reference_months,
    )
    composite = F.when(F.col("n_scores") == len(CORE_INDICATORS), F.col("total"))
    return turning_points.join(scores, [*ECONOMY_KEYS, "month"], "left").select(
        *ECONOMY_KEYS,
        "peak_date",
        "moment",
        "month",
        *alias_columns(n_scores="coalesce(n_scores, 0)", composite=composite),
    )


def compute_returns_by_state(regime: DataFrame) -> DataFrame:
    """Summarize the index's forward returns by starting season, phase and stance, pooled across economies."""
    window = ordered_window(ECONOMY_KEYS)
    return_columns = {
        f"return_{horizon}": percent_change(F.lead("spx", horizon).over(window), "spx")
        for horizon in RETURN_HORIZONS
    }
    forward_returns = materialize(
        regime.select(*CYCLES, *alias_columns(return_columns)), "forward-returns"
    )

    column_by_horizon = dict(zip(RETURN_HORIZONS, return_columns, strict=True))
    by_horizon = stack_columns(
        forward_returns, list(CYCLES), "horizon_months", "pct", column_by_horizon
    ).filter("pct is not null")
    by_state = stack_columns(
        by_horizon, ["horizon_months", "pct"], "cycle", "state", list(CYCLES)
    )
    returns = by_state.filter("state is not null")

    group_keys = ["cycle", "state", "horizon_months"]
    summary = returns.groupBy(*group_keys).agg(
        *alias_columns(
            n="count(*)",
            mean_pct="avg(pct)",
            worst_pct="min(pct)",
            loss_share="count_if(pct < 0) / count(*)",
        )
    )
    # Low-cardinality keys: at most 36 groups (12 states x 3 horizons), each growing with the number of economies.
    return summary.join(
        distributed_median(returns, group_keys, "pct", few_keys=True), group_keys
    ).selectExpr(
        *group_keys, "n", "mean_pct", "median as median_pct", "worst_pct", "loss_share"
    )


def _filter_main_index(market_declines: DataFrame) -> DataFrame:
    return market_declines.filter(F.col("series_id") == SHARE_INDEX)
