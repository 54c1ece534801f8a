"""Parse the provider's series descriptions from each batch's metadata document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.functions.documents import parse_json_object, string_fields_ddl
from macrotide.functions.text import read_date
from macrotide.operators.versions import keep_first
from macrotide.vocabulary import BATCH_KEYS, ECONOMY_KEYS, SERIES_KEYS

DESCRIPTION_FIELDS = (
    "title",
    "units",
    "units_short",
    "frequency",
    "frequency_short",
    "seasonal_adjustment",
    "seasonal_adjustment_short",
    "observation_start",
    "observation_end",
    "last_updated",
)
# "seriess" is the provider's field name, not a typo.
METADATA_FIELDS = (
    f"seriess array<struct<{string_fields_ddl(['id', *DESCRIPTION_FIELDS])}>>"
)


def get_latest_descriptions(documents: DataFrame) -> DataFrame:
    """Return the latest description of each series. Missing fields are never filled from older versions."""
    latest = keep_first(_elements(documents), SERIES_KEYS, _precedence_order())
    return latest.select(*SERIES_KEYS, *DESCRIPTION_FIELDS, "ingested_at")


def get_description_history(documents: DataFrame) -> DataFrame:
    """Return one description per series and ingestion date."""
    return keep_first(_elements(documents), BATCH_KEYS, _precedence_order()).select(
        *BATCH_KEYS, *DESCRIPTION_FIELDS
    )


def find_malformed_documents(documents: DataFrame) -> DataFrame:
    """Return the documents whose payload is not a complete JSON object, unchanged."""
    return documents.filter(F.isnull(parse_json_object("payload", METADATA_FIELDS)))


def _elements(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per series. ``series_id`` comes from the payload and may differ from the requested id."""
    exploded = documents.select(
        *ECONOMY_KEYS,
        "ingested_at",
        *alias_columns(requested_id="series_id"),
        F.posexplode(parse_json_object("payload", METADATA_FIELDS)["seriess"]).alias(
            "position", "element"
        ),
    )
    flattened = (
        exploded.select("*", "element.*")
        .withColumnRenamed("id", "series_id")
        .filter("series_id is not null")
    )
    return derive_columns(
        flattened,
        observation_start=read_date("observation_start"),
        observation_end=read_date("observation_end"),
    )


def _precedence_order() -> list[Column]:
    return [F.desc("ingested_at"), F.asc("requested_id"), F.asc("position")]
