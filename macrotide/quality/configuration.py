"""Validation checks for the manually maintained configuration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.operators.assertions import has_unaccepted_value
from macrotide.operators.reshaping import stack_columns
from macrotide.vocabulary import (
    CADENCES,
    CATALOG_LISTS,
    ECONOMY_KEYS,
    EQUITIES,
    FREQUENCIES,
    PILLARS,
)

_ACCEPTED_VALUES = {
    "list_name": (*CATALOG_LISTS, EQUITIES),
    "pillar": (*PILLARS, ""),
    "freq": FREQUENCIES,
    "ingest": CADENCES,
}


def find_unaccepted_values(entries: DataFrame) -> DataFrame:
    """Return one row per entry and column that fails the accepted-values check. Nulls are allowed."""
    bad_values = {
        name: F.when(has_unaccepted_value({name: values}), F.col(name))
        for name, values in _ACCEPTED_VALUES.items()
    }
    id_columns = [*ECONOMY_KEYS, "list_name", "list_pos", "series_id"]
    return stack_columns(
        entries, id_columns, "column_name", "bad_value", bad_values
    ).filter("bad_value is not null")
