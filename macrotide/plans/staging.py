"""Parse and deduplicate archived provider records into the current view of each series.

Fetches overlap and providers revise their data, so the same date arrives many times. The latest fetch takes precedence.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.functions.text import read_date, read_number
from macrotide.operators.versions import keep_greatest
from macrotide.plans.layout import LANE, Layout
from macrotide.vocabulary import (
    BATCH_KEYS,
    ECONOMY_KEYS,
    EQUITIES,
    OBSERVATION_KEYS,
    SERIES_KEYS,
    STATISTICS,
)

# Deduplication order: for each date, keep the record or bar that sorts highest on these columns.
VALUE_PRECEDENCE = ("ingested_at", "realtime_start", "value")
RECORD_PRECEDENCE = (*VALUE_PRECEDENCE, "realtime_end")
BAR_PRECEDENCE = ("ingested_at", "bar_time", "close")

# Staging leaves each partition sorted by this key. With ``series_id`` first, queries that filter
# the stored table to a few series can skip the Parquet pages of all others.
_SERIES_FIRST_KEY = ("series_id", *ECONOMY_KEYS, "observation_date")

OBSERVATION_COLUMNS = (
    *OBSERVATION_KEYS,
    "value",
    "realtime_start",
    "realtime_end",
    "ingested_at",
)
VALUE_COLUMNS = (*OBSERVATION_KEYS, "value", "ingested_at")
PRICE_DECIMALS = 6


def parse_records(raw: DataFrame) -> DataFrame:
    """Parse raw records, dropping those without a valid date. Other invalid fields and the ``.`` marker become null."""
    # As a plain column, the date would be parsed twice, and before any downstream filter on the series.
    # As a generator's output it is parsed once, and those filters are pushed down below it.
    with_date = derive_columns(
        raw, observation_date=F.explode(F.array(read_date("obs_date")))
    )
    parsed = derive_columns(
        with_date.filter("observation_date is not null"),
        value=read_number("obs_value"),
        realtime_start=read_date("realtime_start"),
        realtime_end=read_date("realtime_end"),
    )
    return parsed.drop("obs_date", "obs_value")


def find_undated_records(raw: DataFrame) -> DataFrame:
    """Return the raw records that ``parse_records`` drops for lacking a valid date."""
    return raw.filter(F.isnull(read_date("obs_date")))


def repartition_by_series(
    df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Repartition by series so that downstream steps keyed by date, month or fetch reuse a single shuffle.

    No sort precedes the shuffle, and colocating the rows of a series compresses well. The size of a series is
    limited because the calendar bounds both its dates and its fetches.
    """
    return (
        df.repartition(num_partitions, *SERIES_KEYS)
        if num_partitions
        else df.repartition(*SERIES_KEYS)
    )


def current_observations(records: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Return the latest record for each series and date. A newer null supersedes an older value."""
    return _deduplicate_by_precedence(
        records.select(*OBSERVATION_COLUMNS), RECORD_PRECEDENCE, layout
    )


def current_values(records: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Return ``current_observations`` without the validity dates, which avoids reading ``realtime_end``."""
    return _deduplicate_by_precedence(records, VALUE_PRECEDENCE, layout).select(
        *VALUE_COLUMNS
    )


def upsert_landed_records(
    existing: DataFrame, landed: DataFrame, layout: Layout | None = None
) -> DataFrame:
    """Upsert parsed records from landed documents into archived or staged rows, keeping one row per series and date.

    A landed record takes precedence unless it is older. Ties within a landed batch go to the greatest value.
    """
    combined = derive_columns(existing, is_landed="false").unionByName(
        derive_columns(landed.select(*existing.columns), is_landed="true")
    )
    validity_columns = [
        name for name in ("realtime_start", "realtime_end") if name in existing.columns
    ]
    candidates = derive_columns(
        combined,
        archived_start=(
            "if(is_landed, null, realtime_start)" if validity_columns else "date(null)"
        ),
    )
    precedence = (
        "ingested_at",
        "is_landed",
        "archived_start",
        "value",
        *validity_columns,
    )
    return _deduplicate_by_precedence(candidates, precedence, layout).select(
        *existing.columns
    )


def stage_values(raw: DataFrame) -> DataFrame:
    """Parse raw records and return their ``current_values``."""
    return current_values(parse_records(raw))


def parse_bars(bars: DataFrame) -> DataFrame:
    """Return bars with their exchange-local date and unadjusted ``close``. Non-finite closes become null."""
    exchange_time = "timestampadd(minute, coalesce(utc_offset_minutes, 0), bar_time)"
    close = F.when(F.abs("close_price") < math.inf, F.col("close_price"))
    return bars.select(
        *BATCH_KEYS,
        "bar_time",
        *alias_columns(observation_date=f"to_date({exchange_time})", close=close),
    )


def filter_bars_with_close(bars: DataFrame) -> DataFrame:
    """Parse bars, drop those without a close, and add the close rounded to six decimals as ``value``.

    Unlike a missing statistic, a missing close is a download error and does not supersede an older value.
    """
    return _with_rounded_close(parse_bars(bars).filter("close is not null"))


def get_latest_prices(closes: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Return the latest close for each exchange date. Rounding after the shuffle avoids shuffling the price twice."""
    return _with_rounded_close(
        _deduplicate_by_precedence(closes.drop("value"), BAR_PRECEDENCE, layout)
    ).select(*VALUE_COLUMNS)


def union_providers(statistics: DataFrame, equities: DataFrame) -> DataFrame:
    """Union the rows of both providers, adding a ``provider`` column to identify the source."""
    return derive_columns(statistics, provider=F.lit(STATISTICS)).unionByName(
        derive_columns(equities, provider=F.lit(EQUITIES)), allowMissingColumns=True
    )


def filter_by_provider(df: DataFrame, provider: str) -> DataFrame:
    """Filter to one provider's rows and drop the ``provider`` column."""
    return df.filter(F.col("provider") == provider).drop("provider")


def _with_rounded_close(closes: DataFrame) -> DataFrame:
    return derive_columns(closes, value=F.bround("close", PRICE_DECIMALS))


def _deduplicate_by_precedence(
    records: DataFrame, precedence: Sequence[str], layout: Layout | None
) -> DataFrame:
    """Keep the highest-precedence record for each series and date, partitioning by ``layout`` if provided."""
    partitioned = layout.place(records) if layout else records
    keys = (
        (*_SERIES_FIRST_KEY, LANE) if LANE in partitioned.columns else _SERIES_FIRST_KEY
    )
    return keep_greatest(partitioned, keys, precedence).drop(LANE)
