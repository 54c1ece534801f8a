"""The native-frequency observation fact table and the change metrics derived from it."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.functions.months import month_index
from macrotide.functions.numeric import round_float_noise, percent_change
from macrotide.operators.alignment import value_months_before
from macrotide.operators.resampling import resample_monthly
from macrotide.operators.selection import broadcast_if_small
from macrotide.operators.sequences import ordered_window, unbounded_window
from macrotide.settings import DEFAULT_TIMELINE, Timeline
from macrotide.vocabulary import ECONOMY_KEYS, OBSERVATION_KEYS, SERIES_KEYS

RECESSION_SERIES = "USREC"
_CHANGE_MONTHS = {"change_1m": 1, "change_3m": 3, "change_1y": 12}


def known_values(observations: DataFrame) -> DataFrame:
    """Return the key and value columns of observations with a non-null value."""
    return observations.filter("value is not null").select(*OBSERVATION_KEYS, "value")


def all_observations(observations: DataFrame, derived: DataFrame) -> DataFrame:
    """Union fetched and derived values. If series ids collide, both rows are kept so that tests can detect it."""
    return known_values(observations).unionByName(derived)


def observation_facts(
    values: DataFrame, observations: DataFrame, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Add the ``is_recession`` and ``in_display_window`` flags to ``values``.

    The recession flag is the staged value dated on the first of the month, and is never forward-filled. Recession
    months are packed into one small bitmap row per economy so that they can be broadcast. Eagerly counts those rows.
    """
    month_idx = month_index("observation_date")
    word_idx = F.shiftright(month_idx, 6)
    bit_idx = month_idx.bitwiseAND(63)
    recession_months = observations.filter(
        f"series_id = '{RECESSION_SERIES}' and value = 1 and day(observation_date) = 1"
    )
    grouped_by_word = (
        derive_columns(recession_months, word=word_idx, bit=bit_idx)
        .repartition(*ECONOMY_KEYS)
        .groupBy(*ECONOMY_KEYS, "word")
    )
    recession_bitmaps = (
        grouped_by_word.agg(*alias_columns(bits="bit_or(shiftleft(1L, bit))"))
        .groupBy(*ECONOMY_KEYS)
        .agg(
            *alias_columns(
                recessions="map_from_entries(collect_list(struct(word, bits)))"
            )
        )
    )
    flag_columns = alias_columns(
        is_recession=F.getbit(
            F.try_element_at("recessions", word_idx), bit_idx
        ).eqNullSafe(1),
        in_display_window=F.col("observation_date") >= timeline.history_start,
    )
    return values.join(
        broadcast_if_small(recession_bitmaps), list(ECONOMY_KEYS), "left"
    ).select(*OBSERVATION_KEYS, "value", *flag_columns)


def build_monthly_summaries(observations: DataFrame) -> DataFrame:
    """Compute each series' monthly mean and month-end value, including months whose values are all null."""
    return derive_columns(
        resample_monthly(observations, SERIES_KEYS),
        mean_value=round_float_noise("mean_value"),
    )


def growth_columns(
    observations: DataFrame, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Add year-over-year and period-over-period growth, and an index rebased to 100 at the first displayed value.

    The one-year lookback uses calendar dates rather than row offsets, so it handles any frequency and any gaps.
    """
    window = ordered_window(SERIES_KEYS, "observation_date")
    displayed_value = F.when(
        F.col("observation_date") >= timeline.history_start, F.col("value")
    )
    return derive_columns(
        known_values(observations),
        value_yoy_pct=percent_change(
            "value", value_months_before("value", SERIES_KEYS, "observation_date", 12)
        ),
        value_pop_pct=percent_change("value", F.lag("value").over(window)),
        value_indexed=F.try_divide(
            "value",
            F.first(displayed_value, ignorenulls=True).over(unbounded_window(window)),
        )
        * 100,
    )


def build_change_table(observations: DataFrame, run_date: date) -> DataFrame:
    """Return each series' latest value as of ``run_date`` and its change over one, three and twelve months."""
    values = known_values(observations).filter(F.col("observation_date") <= run_date)
    with_latest_date = derive_columns(
        values,
        latest_date=F.max("observation_date").over(Window.partitionBy(*SERIES_KEYS)),
    )

    def lookback_value_sql(months: int) -> str:
        cutoff_condition = f"observation_date <= add_months(latest_date, -{months})"
        return f"max_by(value, case when {cutoff_condition} then observation_date end)"

    changes = {
        name: f"{lookback_value_sql(0)} - {lookback_value_sql(months)}"
        for name, months in _CHANGE_MONTHS.items()
    }
    return with_latest_date.groupBy(*SERIES_KEYS, "latest_date").agg(
        *alias_columns(latest_value=lookback_value_sql(0)), *alias_columns(changes)
    )
