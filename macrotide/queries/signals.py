"""Queries for the monthly panel, the signals derived from it, and the dashboard marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.functions.columns import alias_columns
from macrotide.jobs.update import ensure_tables
from macrotide.operators.sequences import ordered_window
from macrotide.plans import dashboard, monitor, provisional, signals
from macrotide.plans.levels import get_levels
from macrotide.plans.panel import PHASE_AXES, SEASON_AXES, add_axes
from macrotide.plans.rules import RULE_FIELDS
from macrotide.queries.common import build_table, load_holdings, load_warehouse
from macrotide.settings import SignalSettings
from macrotide.vocabulary import CYCLES, ECONOMY_KEYS


def monthly_levels(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the signal series aligned to each economy's gap-free monthly calendar."""
    return load_warehouse(spark, data_dir, store).monthly_levels()


def monthly_panel(
    spark: SparkSession,
    data_dir: str,
    settings: SignalSettings | None = None,
    store: str | None = None,
) -> DataFrame:
    """Build and write the monthly panel: levels, spreads, changes and the share price trend."""
    return build_table(spark, data_dir, store, "monthly_panel", settings=settings)


def rate_seasons(
    spark: SparkSession,
    data_dir: str,
    settings: SignalSettings | None = None,
    store: str | None = None,
) -> DataFrame:
    """Classify each month's rate season from changes in short-term and long-term rates."""
    warehouse = load_warehouse(spark, data_dir, store, settings)
    levels = warehouse.monthly_levels(get_levels("ff", "y10"))
    seasons = signals.forward_fill_season(
        signals.classify_season(add_axes(levels, SEASON_AXES, warehouse.settings))
    )
    return seasons.select(
        *ECONOMY_KEYS, "month", "lvl", "slp", "season", "season_carried"
    )


def credit_phases(
    spark: SparkSession,
    data_dir: str,
    settings: SignalSettings | None = None,
    store: str | None = None,
) -> DataFrame:
    """Classify each month's credit phase from changes in share prices and the credit spread."""
    warehouse = load_warehouse(spark, data_dir, store, settings)
    levels = warehouse.monthly_levels(get_levels("spx", "baa"))
    phases = signals.confirm_phase(
        signals.classify_phase(add_axes(levels, PHASE_AXES, warehouse.settings))
    )
    return phases.select(
        *ECONOMY_KEYS, "month", *alias_columns(reading="phase_reading"), "phase"
    )


def signal_flags(
    spark: SparkSession,
    data_dir: str,
    settings: SignalSettings | None = None,
    store: str | None = None,
) -> DataFrame:
    """Return each month's eleven unmasked flags, their counts and the defensive stance trigger."""
    warehouse = load_warehouse(spark, data_dir, store, settings)
    flags = signals.build_monthly_flags(warehouse.monthly_panel, warehouse.settings)
    return flags.select(
        *ECONOMY_KEYS,
        "month",
        *signals.FLAG_COLUMNS,
        "n_s",
        "n_t",
        "n_h",
        "s24",
        "trigger_reduce",
    )


def stance_walk(
    spark: SparkSession,
    data_dir: str,
    settings: SignalSettings | None = None,
    store: str | None = None,
) -> DataFrame:
    """Return each month's portfolio stance alongside the previous month's."""
    regime_df = load_warehouse(spark, data_dir, store, settings).regime
    return regime_df.select(
        *ECONOMY_KEYS,
        "month",
        *alias_columns(
            previous_stance=F.lag("stance").over(ordered_window(ECONOMY_KEYS))
        ),
        "stance",
    )


def regime(
    spark: SparkSession,
    data_dir: str,
    settings: SignalSettings | None = None,
    store: str | None = None,
) -> DataFrame:
    """Build and write the regime mart: each economy's monthly season, phase, flags and stance."""
    return build_table(spark, data_dir, store, "regime", settings=settings)


def stance_episodes(
    spark: SparkSession,
    data_dir: str,
    settings: SignalSettings | None = None,
    store: str | None = None,
) -> DataFrame:
    """Build and write the defensive episodes, with the share index performance during each."""
    return build_table(spark, data_dir, store, "stance_episodes", settings=settings)


def indicator_monitor(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build and write the monitor: each indicator's monthly value with its thresholds, score and flag."""
    return build_table(spark, data_dir, store, "indicator_monitor")


def monitor_caps(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return outlier-resistant axis caps for spike-prone indicators, per display range."""
    return load_warehouse(spark, data_dir, store).monitor_caps


def approx_indicator_percentiles(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute approximate percentiles across economies for each indicator and month."""
    return monitor.compute_indicator_percentiles(
        load_warehouse(spark, data_dir, store).indicator_monitor
    )


def current_reading(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each economy's dashboard summary: latest labels, start of the current stance and active flags."""
    warehouse = load_warehouse(spark, data_dir, store)
    return dashboard.current_reading(
        warehouse.regime, {cycle: warehouse.rule_table(f"{cycle}s") for cycle in CYCLES}
    )


def season_what_if(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the rate moves over the next three months that would change each economy's season."""
    warehouse = load_warehouse(spark, data_dir, store)
    return dashboard.season_what_if(
        warehouse.reading_only("ff", "y10").regime, warehouse.settings
    )


def stance_gauges(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each flag's distance to its threshold in the latest month, and whether it alone decides the stance.

    Reads the regime mart and rule tables from the store, building them only if they are missing.
    """
    tables = ensure_tables(
        load_holdings(spark, data_dir, store), ("regime", *RULE_FIELDS)
    )
    return dashboard.stance_gauges(
        tables["regime"], tables["flags"], tables.record.settings
    )


def provisional_readings(
    spark: SparkSession,
    data_dir: str,
    settings: SignalSettings | None = None,
    store: str | None = None,
) -> DataFrame:
    """Return month-to-date labels for each day with market data, and whether they held until month end."""
    warehouse = load_warehouse(spark, data_dir, store, settings)
    staged_dfs = warehouse.observations, warehouse.stage_prices
    return provisional.provisional_readings(
        *staged_dfs, warehouse.settings, warehouse.timeline
    )
