"""Yield curves. Each curve comes from a single day with values for all tenors, so it never mixes dates."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.functions.months import truncate_to_month, month_diff
from macrotide.operators.reshaping import pivot_series, stack_columns
from macrotide.operators.selection import BloomFilter
from macrotide.operators.sequences import forward_fill, ordered_window
from macrotide.vocabulary import ECONOMY_KEYS


class Tenor(NamedTuple):
    """One maturity on the yield curve."""

    series_id: str
    years: float
    label: str


# Tenors from shortest to longest, keyed by column name. The policy rate anchors the short end.
TENORS = {
    "ff": Tenor("DFF", 0.0, "FF"),
    "m3": Tenor("DGS3MO", 0.25, "3M"),
    "y2": Tenor("DGS2", 2.0, "2Y"),
    "y5": Tenor("DGS5", 5.0, "5Y"),
    "y10": Tenor("DGS10", 10.0, "10Y"),
    "y30": Tenor("DGS30", 30.0, "30Y"),
}
SNAPSHOT_MONTHS = {"now": 0, "m6": 6, "m12": 12}


def complete_days(observations: DataFrame) -> DataFrame:
    """Return each economy's days on which every tenor has a value, with one column per tenor."""
    pivoted = pivot_series(
        observations,
        ECONOMY_KEYS,
        {name: tenor.series_id for name, tenor in TENORS.items()},
    )
    return pivoted.dropna(subset=list(TENORS))


def filter_to_snapshot_days(observations: DataFrame, n_economies: int) -> DataFrame:
    """Filter observations to the days that ``build_curve_snapshots`` selects, plus a few Bloom filter false positives.

    Scans the input twice. Each tenor's observation dates are shuffled as a bitmap with 64 days per word, which
    avoids shuffling decades of values.
    """
    series_ids = [tenor.series_id for tenor in TENORS.values()]
    tenor_observations = observations.filter(
        F.col("series_id").isin(series_ids) & F.isnotnull("value")
    )
    indexed = derive_columns(
        tenor_observations,
        word="shiftright(unix_date(observation_date), 6)",
        bit="unix_date(observation_date) & 63",
    )
    all_tenors_mask = " & ".join(
        f"bit_or(if(series_id = '{series_id}', shiftleft(1L, bit), 0L))"
        for series_id in series_ids
    )
    bitmaps = (
        indexed.groupBy(*ECONOMY_KEYS, "word")
        .agg(*alias_columns(bits=all_tenors_mask))
        .filter("bits <> 0")
        .repartition(*ECONOMY_KEYS)
    )
    set_bits = derive_columns(bitmaps, bit="explode(sequence(0, 63))").filter(
        "getbit(bits, bit) = 1"
    )
    days = derive_columns(set_bits, day="date_from_unix_date(word * 64 + bit)")
    with_latest = derive_columns(
        days, latest=F.max("day").over(Window.partitionBy(*ECONOMY_KEYS))
    )
    snapshot_day_exprs = (
        f"max(if(day <= add_months(latest, -{months}), day, null))"
        for months in SNAPSHOT_MONTHS.values()
    )
    snapshot_days = with_latest.groupBy(*ECONOMY_KEYS).agg(
        *alias_columns(days=f"array({', '.join(snapshot_day_exprs)})")
    )
    keys_df = snapshot_days.select(
        *ECONOMY_KEYS, *alias_columns(observation_date=F.explode("days"))
    )
    return BloomFilter(
        keys_df, keys_df.columns, n_economies * len(SNAPSHOT_MONTHS)
    ).split(tenor_observations)[0]


def build_curve_snapshots(daily_curves: DataFrame) -> DataFrame:
    """Return the latest curve and the curves as of six and twelve months before it, with one row per tenor."""
    with_latest = derive_columns(
        daily_curves,
        latest=F.max("observation_date").over(Window.partitionBy(*ECONOMY_KEYS)),
    )
    day_struct = f"struct(observation_date, {', '.join(TENORS)})"
    snapshot_exprs = {
        name: f"""max(case when observation_date <= add_months(latest, -{months})
                           then struct({months} as months_back, {day_struct} as day) end)"""
        for name, months in SNAPSHOT_MONTHS.items()
    }
    wide_snapshots = with_latest.groupBy(*ECONOMY_KEYS).agg(
        *alias_columns(snapshot_exprs)
    )
    snapshots = stack_columns(
        wide_snapshots, ECONOMY_KEYS, "snapshot", "curve", list(snapshot_exprs)
    ).filter("curve is not null")
    tenor_structs = [
        F.struct(
            F.lit(tenor.years).alias("tenor_years"),
            F.lit(tenor.label).alias("tenor_label"),
            F.lit(tenor.years == 0).alias("is_policy_rate"),
            F.col(f"curve.day.{name}").alias("yield"),
        )
        for name, tenor in TENORS.items()
    ]
    date_columns = alias_columns(
        months_back="curve.months_back", snapshot_date="curve.day.observation_date"
    )
    return snapshots.select(
        *ECONOMY_KEYS, "snapshot", *date_columns, F.inline(F.array(*tenor_structs))
    )


def build_curve_history(daily_curves: DataFrame) -> DataFrame:
    """Return the curve on each month's last complete day, with its slope and the number of consecutive months inverted.

    A month without a complete day ends an inversion, because its slope is unknown.
    """
    month_ends = daily_curves.groupBy(
        *ECONOMY_KEYS, *alias_columns(month=truncate_to_month("observation_date"))
    ).agg(
        *alias_columns(
            snapshot_date="max(observation_date)", n_complete_days="int(count(*))"
        ),
        *alias_columns({name: F.max_by(name, "observation_date") for name in TENORS}),
    )
    window = ordered_window(ECONOMY_KEYS)
    with_slope = derive_columns(month_ends, slope="y10 - ff")
    with_previous = derive_columns(
        with_slope,
        inverted_before=F.lag(F.expr("case when slope < 0 then month end")).over(
            window
        ),
    )
    with_inversion_start = derive_columns(
        with_previous,
        since=forward_fill(
            "case when not (inverted_before <=> add_months(month, -1)) then month end",
            window,
        ),
    )
    months_inverted = F.when(
        F.col("slope") < 0, month_diff("since", "month") + 1
    ).otherwise(0)
    return derive_columns(with_inversion_start, months_inverted=months_inverted).drop(
        "inverted_before", "since"
    )
