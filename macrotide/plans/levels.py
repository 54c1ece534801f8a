"""Resample mixed-frequency series onto one gap-free monthly calendar per economy.

An economy may have any number of series, but only a small fixed set feeds its signals. Once those are
selected and staged, the calendar bounds each economy's row count, and a single shuffle by economy serves
the monthly aggregation and every downstream window, up to the stance calculation.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrotide.functions.columns import Expression, derive_columns, alias_columns
from macrotide.functions.numeric import round_float_noise
from macrotide.operators.resampling import fill_missing_months
from macrotide.operators.sequences import forward_fill, ordered_window
from macrotide.settings import DEFAULT_TIMELINE, Timeline
from macrotide.vocabulary import ECONOMY_KEYS, SHARE_INDEX


@dataclass(frozen=True)
class Level:
    """Specifies how to resample a series into one monthly column.

    Attributes:
        series_id: The series to read.
        month_end: Take the month's last value instead of its mean.
        on_days_of: Use only the dates on which this other series has a value.
        carry_months: The maximum number of months to forward-fill; ``None`` for no limit.
    """

    series_id: str
    month_end: bool = False
    on_days_of: str | None = None
    carry_months: int | None = 0


LEVELS = {
    "ff": Level("DFF"),
    "ff_bd": Level("DFF", on_days_of="DGS10"),
    "y2": Level("DGS2"),
    "y10": Level("DGS10"),
    "baa": Level("BAA10Y"),
    "spx": Level(SHARE_INDEX, month_end=True),
    "claims": Level("ICSA"),
    "usd": Level("DTWEXBGS"),
    "sahm": Level("SAHMREALTIME", carry_months=2),
    "rec": Level("USREC", carry_months=2),
    "sloos": Level("DRTSCILM", month_end=True, carry_months=None),
    "lr_ff": Level("FEDTARMDLR", month_end=True, carry_months=None),
}

# Months between a value's observation date and the month in which it first becomes available.
PUBLICATION_LAGS = {"DRTSCILM": 1}

# These series and all share prices determine the calendar's last month. Rows with null values count too.
HORIZON_SERIES = ("DFF", "DGS10", "BAA10Y")

_OTHER_INDEXES = "other indexes"


def get_levels(*names: str) -> dict[str, Level]:
    """Return a subset of the standard levels, so that callers can avoid reading unused series."""
    return {name: LEVELS[name] for name in names}


def required_statistics_series(levels: Mapping[str, Level] = LEVELS) -> list[str]:
    """Return the ids of the statistics series that the levels and their calendar depend on."""
    referenced_ids = {
        series_id
        for level in levels.values()
        for series_id in (level.series_id, level.on_days_of)
        if series_id
    }
    return sorted({*referenced_ids, *HORIZON_SERIES} - {SHARE_INDEX})


def monthly_levels(
    observations: DataFrame,
    prices: DataFrame,
    levels: Mapping[str, Level] = LEVELS,
    timeline: Timeline = DEFAULT_TIMELINE,
    tasks: int | None = None,
) -> DataFrame:
    """Return one row per economy and month, from the panel's start through the economy's latest market data."""
    monthly = aggregate_monthly(
        prepare_level_inputs(observations, prices, levels, tasks=tasks),
        ECONOMY_KEYS,
        levels,
    )
    return complete_calendar(monthly, ECONOMY_KEYS, levels, timeline)


def prepare_level_inputs(
    observations: DataFrame,
    prices: DataFrame,
    levels: Mapping[str, Level] = LEVELS,
    versions: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Select the staged rows that the levels need, partition them by economy and add the lag-adjusted ``month``.

    Indexes other than the main one only affect the horizon, so they are collapsed into one series.
    ``versions`` lists additional key columns for inputs with multiple versions per date.
    ``tasks`` sets the number of partitions; Spark chooses it if omitted.
    """
    statistics = observations.filter(
        F.col("series_id").isin(required_statistics_series(levels))
    )
    grain = [*ECONOMY_KEYS, "series_id", "observation_date", *versions]
    index_prices = (
        derive_columns(
            prices,
            series_id=F.when(F.col("series_id") == SHARE_INDEX, SHARE_INDEX).otherwise(
                _OTHER_INDEXES
            ),
        )
        .groupBy(*grain)
        .agg(*alias_columns(value="max(value)"))
    )
    lag_sql = " + ".join(
        f"if(series_id = '{series_id}', {months}, 0)"
        for series_id, months in PUBLICATION_LAGS.items()
    )
    combined = statistics.select(*grain, "value").unionByName(index_prices)
    combined = (
        combined.repartition(tasks, *ECONOMY_KEYS)
        if tasks
        else combined.repartition(*ECONOMY_KEYS)
    )
    return derive_columns(
        combined, month=f"add_months(trunc(observation_date, 'month'), {lag_sql})"
    )


def aggregate_monthly(
    inputs: DataFrame, keys: Sequence[str], levels: Mapping[str, Level] = LEVELS
) -> DataFrame:
    """Aggregate the output of ``prepare_level_inputs`` to one row per key and month, with a column per level."""
    aggregates = {name: _level_aggregate(name, level) for name, level in levels.items()}
    grouped_by_month = _select_level_values(inputs, keys, levels).groupBy(
        *keys, "month"
    )
    return grouped_by_month.agg(
        *alias_columns(aggregates, sets_horizon="any(sets_horizon)")
    )


def aggregate_month_to_date(
    inputs: DataFrame, levels: Mapping[str, Level] = LEVELS
) -> DataFrame:
    """Compute the month-to-date equivalent of ``aggregate_monthly`` for each day with market data."""
    # The window frame includes all rows of the current date.
    window = ordered_window([*ECONOMY_KEYS, "month"], "observation_date")
    running_aggregates = {
        name: (F.last(name, ignorenulls=True) if level.month_end else F.avg(name)).over(
            window
        )
        for name, level in levels.items()
    }
    n_market_rows = F.count_if("sets_horizon").over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    is_last_row_of_day = (
        ~F.lead("observation_date").over(window).eqNullSafe(F.col("observation_date"))
    )
    month_to_date = derive_columns(
        _select_level_values(inputs, ECONOMY_KEYS, levels),
        running_aggregates,
        sets_horizon=is_last_row_of_day & (n_market_rows > 0),
    )
    rounded_means = {
        name: round_float_noise(name)
        for name, level in levels.items()
        if not level.month_end
    }
    return derive_columns(
        month_to_date.filter("sets_horizon").drop("sets_horizon"), rounded_means
    )


def complete_calendar(
    monthly: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, Level] = LEVELS,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Add rows for missing months up to the horizon, and forward-fill the low-frequency series."""
    dense = fill_missing_months(
        monthly, keys, timeline.panel_start, through="sets_horizon"
    )
    window = ordered_window(keys)
    fill_limits = {
        name: level.carry_months
        for name, level in levels.items()
        if level.carry_months != 0
    }
    return derive_columns(
        dense,
        {
            name: forward_fill(name, window, limit)
            for name, limit in fill_limits.items()
        },
    )


def _select_level_values(
    inputs: DataFrame, keys: Sequence[str], levels: Mapping[str, Level]
) -> DataFrame:
    return inputs.select(
        *keys,
        "month",
        "observation_date",
        *alias_columns(
            sets_horizon=F.col("series_id").isin(
                *HORIZON_SERIES, SHARE_INDEX, _OTHER_INDEXES
            )
        ),
        *alias_columns(
            {name: _level_value_sql(level, keys) for name, level in levels.items()}
        ),
    )


def _level_value_sql(level: Level, keys: Sequence[str]) -> str:
    """Build SQL that returns a row's value if it contributes to the level, and null otherwise."""
    condition = f"series_id = '{level.series_id}'"
    if level.on_days_of:
        partition_clause = f"partition by {', '.join([*keys, 'observation_date'])}"
        condition += f" and any(series_id = '{level.on_days_of}' and value is not null) over ({partition_clause})"
    return f"case when {condition} then value end"


def _level_aggregate(name: str, level: Level) -> Expression:
    if level.month_end:
        return f"max_by({name}, case when {name} is not null then observation_date end)"
    return round_float_noise(f"avg({name})")
