"""Analysis queries for the signal rules and the refresh policy."""

from pyspark.sql import DataFrame, SparkSession

from macrotide.plans.levels import get_levels
from macrotide.queries.common import (
    load_inputs_with_batches,
    load_inputs,
    load_warehouse,
)
from macrotide.settings import RunOptions
from macrotide.studies import (
    conventions,
    cycles,
    fetching,
    markets,
    real_time,
    scenarios,
)


def scenario_sweep(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Summarize episodes, defensive months and marked periods detected for each scenario."""
    marked_periods = load_inputs(spark, data_dir)["marked_periods"]
    return (
        _create_robustness_study(spark, data_dir, store)
        .of_stance()
        .sweep(marked_periods)
    )


def scenario_label_changes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count the months whose labels change under each scenario."""
    return _create_robustness_study(spark, data_dir, store).label_changes()


def scenario_episodes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """List each scenario's defensive episodes and flag those that also occur under the default settings."""
    return _create_robustness_study(spark, data_dir, store).of_stance().episodes()


def compare_spread_conventions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compare both monthly definitions of the term spread with the provider's published spread."""
    return conventions.compare_spreads(
        load_warehouse(spark, data_dir, store).monthly_levels(conventions.SPREAD_LEVELS)
    )


def published_spread_check(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Check that the published spread equals the ten-year yield minus the policy rate on every day."""
    return conventions.check_published_spread(
        load_warehouse(spark, data_dir, store).observations
    )


def mean_vs_month_end(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compare rates and seasons computed from month-end values with those computed from monthly means."""
    levels = load_warehouse(spark, data_dir, store).monthly_levels(
        conventions.MONTH_END_LEVELS
    )
    return conventions.compare_mean_to_month_end(levels)


def state_transitions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count month-to-month transitions of season, phase and stance, with their direction in the cycle."""
    return cycles.count_transitions(load_warehouse(spark, data_dir, store).regime)


def state_runs(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """List each run of consecutive months in one season, phase or stance, with its length and previous state."""
    return cycles.find_state_runs(load_warehouse(spark, data_dir, store).regime)


def episode_entry_flags(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Report each defensive episode's triggers, the gap since the previous one, and whether it began in a bust."""
    warehouse = load_warehouse(spark, data_dir, store)
    return cycles.summarize_episode_entries(
        warehouse.regime, warehouse.inputs["marked_periods"]
    )


def flag_recession_leads(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute each warning flag's hit frequency and lead time around the start of a recession."""
    return cycles.compute_recession_lead_times(
        load_warehouse(spark, data_dir, store).regime
    )


def market_declines(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """List equity index drawdowns of at least ten percent, with their peak, trough and recovery."""
    return markets.find_drawdowns(load_warehouse(spark, data_dir, store).stage_prices)


def decline_protection(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """For each main index drawdown, report whether the stance turned defensive, its lag and the missed rebound."""
    warehouse = load_warehouse(spark, data_dir, store)
    return markets.decline_protection(
        markets.find_drawdowns(warehouse.stage_prices), warehouse.regime
    )


def spread_peak_timing(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Check whether the credit spread peaked within three months of each market trough."""
    warehouse = load_warehouse(spark, data_dir, store)
    spreads = warehouse.monthly_levels(get_levels("baa"))
    return markets.spread_peak_timing(
        markets.find_drawdowns(warehouse.stage_prices), spreads
    )


def composite_score_at_turns(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Sum the core indicator scores around each market peak and trough."""
    warehouse = load_warehouse(spark, data_dir, store)
    core_monitor = warehouse.reading_only("ff", "y10", "baa", "usd").indicator_monitor
    return markets.compute_composite_at_turning_points(
        markets.find_drawdowns(warehouse.stage_prices), core_monitor
    )


def returns_by_state(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Aggregate forward equity index returns by season, phase and stance across all economies."""
    return markets.compute_returns_by_state(
        load_warehouse(spark, data_dir, store).regime
    )


def stance_real_time(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the point-in-time labels for each past month end, and whether later data revised the stance."""
    inputs = load_inputs_with_batches(spark, data_dir, store)
    return real_time.compare_point_in_time_labels(
        inputs["raw_observations"], inputs["price_bars"]
    )


def revision_age_profile(
    spark: SparkSession,
    data_dir: str,
    lookback_months: int = RunOptions.lookback_months,
    store: str | None = None,
) -> DataFrame:
    """Compute how often values are revised, grouped by their age when refetched."""
    return fetching.revision_age_profile(
        load_warehouse(spark, data_dir, store).fetched_values, lookback_months
    )


def fetch_change_rates(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Report how many fetches of each series returned new or changed data."""
    return fetching.compute_change_rates(
        load_warehouse(spark, data_dir, store).fetched_values
    )


def approx_raw_volume(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compare monthly archive record counts with approximate distinct counts of series and data points."""
    return fetching.summarize_raw_volume(
        load_inputs_with_batches(spark, data_dir, store)["raw_observations"]
    )


def _create_robustness_study(
    spark: SparkSession, data_dir: str, store: str | None
) -> scenarios.RobustnessStudy:
    warehouse = load_warehouse(spark, data_dir, store)
    return scenarios.RobustnessStudy(
        warehouse.monthly_panel, warehouse.inputs["scenarios"], warehouse.settings
    )
