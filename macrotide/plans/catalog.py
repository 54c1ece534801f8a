"""Resolve each economy's manually maintained configuration into fetch targets and a series catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.functions.text import blank_to_null
from macrotide.operators.versions import keep_first
from macrotide.vocabulary import (
    CADENCES,
    CATALOG_LISTS,
    ECONOMY_KEYS,
    EQUITIES,
    SERIES_KEYS,
    STATISTICS,
    TARGET_KEYS,
)

_CATALOG_COLUMNS = (
    *SERIES_KEYS,
    "title_display",
    "pillar",
    "freq",
    "ingest",
    "role",
    "is_derived",
    "derived_from",
    "origin",
)
_FREE_TEXT_COLUMNS = (
    "title_display",
    "pillar",
    "freq",
    "ingest",
    "derived_from",
    "origin",
)
_FETCHED_LISTS = (*CATALOG_LISTS, EQUITIES)


def fetch_targets(entries: DataFrame) -> DataFrame:
    """Return the distinct series to fetch from each provider, each at its most frequent requested cadence.

    Derived entries are replaced by their inputs. When cadences tie, the first entry in the
    configuration determines ``origin``.
    """
    scheduled = entries.filter(
        F.col("list_name").isin(*_FETCHED_LISTS) & F.col("ingest").isin(*CADENCES)
    )
    is_equity = F.col("list_name") == EQUITIES
    candidates = scheduled.select(
        *ECONOMY_KEYS,
        "list_name",
        "list_pos",
        "ingest",
        *alias_columns(
            provider=F.when(is_equity, EQUITIES).otherwise(STATISTICS),
            series_id="explode(if(list_name = 'derived', array_compact(inputs), array(series_id)))",
            origin="if(list_name = 'derived', 'derived:' || series_id, list_name)",
            symbol=F.when(is_equity, F.col("symbol")),
            price_source=F.when(is_equity, F.expr("coalesce(price_source, 'default')")),
        ),
    )
    precedence = [
        _rank_in_list("ingest", CADENCES),
        _rank_in_list("list_name", _FETCHED_LISTS),
        "list_pos",
    ]
    return keep_first(candidates, TARGET_KEYS, precedence).select(
        *TARGET_KEYS, "ingest", "origin", "symbol", "price_source"
    )


def find_unscheduled_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that are never fetched because their cadence is missing or unknown."""
    has_invalid_cadence = F.isnull("ingest") | ~F.col("ingest").isin(*CADENCES)
    return entries.filter(
        F.col("list_name").isin(*_FETCHED_LISTS) & has_invalid_cadence
    ).select(*ECONOMY_KEYS, "list_name", "list_pos", "series_id", "ingest")


def series_catalog(entries: DataFrame) -> DataFrame:
    """Return one row per listed series, plus a ``component`` row for each unlisted input of a derived series.

    Entries are not validated here: an id listed twice produces duplicate rows, which the tests are expected to catch.
    """
    listed = derive_columns(
        entries.filter(F.col("list_name").isin(*CATALOG_LISTS)),
        role="list_name",
        derived_from="array_join(inputs, '|')",
    )
    inputs = entries.filter("list_name = 'derived'").select(
        *ECONOMY_KEYS,
        "list_pos",
        "ingest",
        *alias_columns(
            series_id="explode(array_compact(inputs))",
            title_display="'Component of ' || coalesce(title_display, '')",
            role="'component'",
        ),
    )
    components = keep_first(inputs, SERIES_KEYS, ["list_pos"]).join(
        listed.select(*SERIES_KEYS), list(SERIES_KEYS), "left_anti"
    )
    combined = listed.unionByName(components, allowMissingColumns=True)
    cleaned = derive_columns(
        combined,
        {name: blank_to_null(name) for name in _FREE_TEXT_COLUMNS},
        is_derived="int(role = 'derived')",
    )
    return cleaned.select(*_CATALOG_COLUMNS)


def count_by_role(catalog: DataFrame) -> DataFrame:
    """Count catalog rows per economy and role."""
    return catalog.groupBy(*ECONOMY_KEYS, "role").agg(*alias_columns(n_rows="count(*)"))


def series_dimension(catalog: DataFrame, metadata: DataFrame) -> DataFrame:
    """Enrich the catalog with provider metadata, falling back to the catalog's series id and frequency."""
    return catalog.join(metadata, list(SERIES_KEYS), "left").selectExpr(
        *SERIES_KEYS,
        "title_display",
        "coalesce(title, series_id) as title_provider",
        "units",
        "units_short",
        "coalesce(frequency_short, freq) as frequency_short",
        "seasonal_adjustment_short",
        "pillar",
        "role",
        "is_derived",
        "derived_from",
        "origin",
        "observation_start",
        "observation_end",
        "last_updated",
    )


def _rank_in_list(column: str, values: tuple[str, ...]) -> Column:
    return F.array_position(F.lit(list(values)), F.col(column))
