"""Point-in-time analysis: recompute the signals from the data available before later revisions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.operators.sequences import ordered_window
from macrotide.operators.versions import keep_greatest
from macrotide.plans.levels import (
    complete_calendar,
    prepare_level_inputs,
    required_statistics_series,
    aggregate_monthly,
)
from macrotide.plans.panel import monthly_panel
from macrotide.plans.signals import regime
from macrotide.plans.staging import (
    BAR_PRECEDENCE,
    VALUE_PRECEDENCE,
    repartition_by_series,
    filter_bars_with_close,
    parse_records,
)
from macrotide.session import compute_num_tasks
from macrotide.settings import (
    DEFAULT_SIGNALS,
    DEFAULT_TIMELINE,
    SignalSettings,
    Timeline,
)
from macrotide.vocabulary import CYCLES, ECONOMY_KEYS, OBSERVATION_KEYS

VINTAGE_KEYS = (*ECONOMY_KEYS, "as_of")
_LATEST_AS_OF = date.max
# Each task sorts its records several times and explodes them by month end, so shuffle size is a poor proxy for cost.
_RECORDS_PER_TASK = 500_000


def list_ingestion_month_ends(raw: DataFrame) -> list[date]:
    """Return the sorted month-end dates of all ingestion months. Collects at most twelve dates per year."""
    return sorted(
        row[0] for row in raw.select(F.last_day("ingested_at")).distinct().collect()
    )


def build_point_in_time_regime(
    raw: DataFrame,
    bars: DataFrame,
    month_ends: Sequence[date],
    settings: SignalSettings = DEFAULT_SIGNALS,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Build the full regime mart for each ``as_of`` month end, using only the data ingested by that date.

    The inputs are counted eagerly to size the tasks, then scanned once. A month is re-aggregated only for the
    month ends at which it received new data, and those aggregates are carried forward to the other month ends.
    """
    required_records = raw.filter(F.col("series_id").isin(required_statistics_series()))
    num_tasks = compute_num_tasks(
        raw.sparkSession, required_records.count() + bars.count(), _RECORDS_PER_TASK
    )
    versions = prepare_level_inputs(
        _deduplicate_by_ingestion_month(
            repartition_by_series(parse_records(required_records), num_tasks),
            VALUE_PRECEDENCE,
        ),
        _deduplicate_by_ingestion_month(
            repartition_by_series(filter_bars_with_close(bars), num_tasks),
            BAR_PRECEDENCE,
        ),
        versions=["known_from"],
        tasks=num_tasks,
    )
    with_validity = _add_superseded_at(
        versions, [*ECONOMY_KEYS, "month", "series_id", "observation_date"]
    )
    with_refetch_dates = derive_columns(
        with_validity,
        refetches=F.collect_set("known_from").over(
            Window.partitionBy(*ECONOMY_KEYS, "month")
        ),
    )
    aggregates = aggregate_monthly(
        _expand_to_as_of_dates(with_refetch_dates, F.col("refetches")), VINTAGE_KEYS
    )

    versioned_aggregates = _add_superseded_at(
        aggregates.withColumnRenamed("as_of", "known_from"), [*ECONOMY_KEYS, "month"]
    )
    monthly_snapshots = _expand_to_as_of_dates(
        versioned_aggregates, F.lit(list(month_ends))
    )
    levels = complete_calendar(monthly_snapshots, VINTAGE_KEYS, timeline=timeline)
    return regime(
        monthly_panel(levels, settings, VINTAGE_KEYS), settings, timeline, VINTAGE_KEYS
    )


def compare_point_in_time_labels(
    raw: DataFrame, bars: DataFrame, settings: SignalSettings = DEFAULT_SIGNALS
) -> DataFrame:
    """Compare the latest month's labels as of each past month end with the current labels for that month."""
    vintages = build_point_in_time_regime(
        raw, bars, [*list_ingestion_month_ends(raw), _LATEST_AS_OF], settings
    )
    flagged = derive_columns(
        vintages.select(*VINTAGE_KEYS, "month", *CYCLES),
        is_latest=F.isnull(F.lead("month").over(ordered_window(VINTAGE_KEYS))),
        is_hindsight=F.col("as_of") == _LATEST_AS_OF,
    )
    month_window = Window.partitionBy(*ECONOMY_KEYS, "month")
    current_labels = {
        f"{cycle}_now": F.max(F.when(F.col("is_hindsight"), F.col(cycle))).over(
            month_window
        )
        for cycle in CYCLES
    }
    comparison = derive_columns(
        flagged.filter("is_latest or is_hindsight"), current_labels
    ).filter("not is_hindsight")
    return comparison.select(
        "as_of",
        *ECONOMY_KEYS,
        "month",
        *alias_columns({f"{cycle}_then": cycle for cycle in CYCLES}),
        *current_labels,
        *alias_columns(overturned="not (stance <=> stance_now)"),
    )


def _deduplicate_by_ingestion_month(
    records: DataFrame, precedence: Sequence[str]
) -> DataFrame:
    """Keep the highest-precedence record per observation and ingestion month, with that month end as ``known_from``."""
    with_known_from = derive_columns(records, known_from=F.last_day("ingested_at"))
    return keep_greatest(with_known_from, [*OBSERVATION_KEYS, "known_from"], precedence)


def _add_superseded_at(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return derive_columns(
        versions,
        superseded_at=F.lead("known_from").over(ordered_window(keys, "known_from")),
    )


def _expand_to_as_of_dates(versions: DataFrame, as_of_dates: Column) -> DataFrame:
    """Explode each version into one row per ``as_of`` date in ``as_of_dates`` within its validity interval."""
    exploded = versions.withColumn("as_of", F.explode(as_of_dates))
    valid_versions = exploded.filter(
        "known_from <= as_of and (superseded_at <= as_of) is not true"
    )
    return valid_versions.drop("known_from", "superseded_at")
