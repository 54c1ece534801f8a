"""Evaluate the refresh policy by comparing refetch volume with the new and revised values it yields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.functions.months import truncate_to_month, month_diff
from macrotide.operators.versions import flag_changes
from macrotide.vocabulary import BATCH_KEYS, OBSERVATION_KEYS, SERIES_KEYS

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def revision_age_profile(
    observation_versions: DataFrame, lookback_months: int
) -> DataFrame:
    """Compute the revision rate of refetched values by age, to validate the length of the refresh window."""
    refetches = flag_changes(
        observation_versions, OBSERVATION_KEYS, "ingested_at"
    ).filter("not is_new")
    stats_by_age = refetches.groupBy(
        *alias_columns(age_months=month_diff("observation_date", "ingested_at"))
    ).agg(
        *alias_columns(
            n_refetched="count(*)",
            n_revised="count_if(is_revised)",
            revised_share="count_if(is_revised) / count(*)",
            n_series_revised=F.count_distinct(
                *(F.when(F.col("is_revised"), F.col(key)) for key in SERIES_KEYS)
            ),
        )
    )
    return derive_columns(
        stats_by_age, beyond_window=F.col("age_months") > lookback_months
    )


def compute_change_rates(observation_versions: DataFrame) -> DataFrame:
    """Summarize how often each series' batches contain new or revised values, to align polling with publication."""
    batch_stats = (
        flag_changes(observation_versions, OBSERVATION_KEYS, "ingested_at")
        .groupBy(*BATCH_KEYS)
        .agg(
            *alias_columns(
                records="count(*)",
                added="count_if(is_new)",
                revised="count_if(is_revised)",
            )
        )
    )
    return batch_stats.groupBy(*SERIES_KEYS).agg(
        *alias_columns(
            n_batches="count(*)",
            n_idle_batches="count_if(added + revised = 0)",
            n_records="sum(records)",
            n_new="sum(added)",
            n_revised="sum(revised)",
            last_change_at="max(case when added + revised > 0 then ingested_at end)",
        )
    )


def summarize_raw_volume(raw: DataFrame) -> DataFrame:
    """Count records and estimate distinct series and data points per ingestion month, plus an ``all`` total row.

    The total merges the monthly HyperLogLog sketches, so the raw archive is scanned only once.
    """
    point_hash = F.when(F.isnotnull("obs_date"), F.xxhash64(*SERIES_KEYS, "obs_date"))
    monthly_sketches = raw.groupBy(
        *alias_columns(month=truncate_to_month("ingested_at"))
    ).agg(
        *alias_columns(
            records="count(*)",
            series=F.hll_sketch_agg(F.xxhash64(*SERIES_KEYS), _SKETCH_BITS),
            points=F.hll_sketch_agg(point_hash, _SKETCH_BITS),
        )
    )
    total = monthly_sketches.agg(
        *alias_columns(
            records="coalesce(sum(records), 0)",
            series="hll_union_agg(series)",
            points="hll_union_agg(points)",
        )
    )
    with_period = derive_columns(
        monthly_sketches, period="date_format(month, 'yyyy-MM')"
    ).drop("month")
    periods = with_period.unionByName(derive_columns(total, period="'all'"))
    return periods.select(
        "period",
        *alias_columns(
            n_records="records",
            approx_series="hll_sketch_estimate(series)",
            approx_points="hll_sketch_estimate(points)",
        ),
    )
