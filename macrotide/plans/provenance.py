"""Upsert the raw folder into the current values and trace each value to the fetch that produced it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.functions.text import parse_utc_timestamp
from macrotide.operators.reshaping import union_all
from macrotide.operators.versions import keep_greatest, upsert
from macrotide.plans import documents
from macrotide.plans.ingestion import FULL_PRICES_START
from macrotide.vocabulary import (
    BATCH_KEYS,
    ECONOMY_KEYS,
    PROVIDER_OBSERVATION_KEYS,
    STATISTICS,
)

# The merge sorts rows by this key, which enables data skipping by provider and series in the stored table.
MERGE_KEY = ("provider", "series_id", *ECONOMY_KEYS, "observation_date")
_BATCH_SOURCE_KEY = (*BATCH_KEYS, "provider", "origin")


def upsert_values(current: DataFrame, files: DataFrame) -> DataFrame:
    """Upsert the files' records into the current values of both providers, labelling each row with its ``change``.

    Revisions overwrite existing values, but late-arriving older batches do not. Values are idempotent
    under merging the same files again.
    """
    incoming = keep_greatest(
        documents.extract_response_records(files), MERGE_KEY, ["ingested_at", "value"]
    )
    merged = upsert(current, incoming, MERGE_KEY, "ingested_at")
    return merged.select(*PROVIDER_OBSERVATION_KEYS, "value", "ingested_at", "change")


def add_value_provenance(
    current: DataFrame, files: DataFrame, archived_manifests: DataFrame
) -> DataFrame:
    """Return each merged value with its ``origin`` (archive or landed file) and its batch's manifest fields.

    Archived share prices have no manifest, and malformed manifests are treated as missing. ``full_history`` is null
    unless the manifest includes the request parameters.
    """
    archived = derive_columns(
        archived_manifests,
        provider=F.lit(STATISTICS),
        origin="'archive'",
        requested_from="request_params.observation_start",
    )
    landed = derive_columns(
        documents.extract_manifests(files).filter("is_complete"),
        origin="'landed'",
        retrieved_at=parse_utc_timestamp("retrieved_at"),
        requested_from=f"if(provider = '{STATISTICS}', request_params.observation_start, request_params.start)",
    )
    full_start_sql = f"if(provider = '{STATISTICS}', null, '{FULL_PRICES_START}')"
    manifest_columns = ["endpoint", "retrieved_at", "sha256", "requested_from"]
    flag_columns = alias_columns(
        documented="true",
        full_history=f"nvl2(request_params, requested_from <=> {full_start_sql}, null)",
    )
    manifests = union_all(
        df.select(*_BATCH_SOURCE_KEY, *manifest_columns, *flag_columns)
        for df in (archived, landed)
    )

    values = derive_columns(
        upsert_values(current, files), origin="if(change = 'kept', 'archive', 'landed')"
    )
    with_provenance = derive_columns(
        values.join(manifests, list(_BATCH_SOURCE_KEY), "left"),
        documented="documented is true",
    )
    return with_provenance.select(
        *values.drop("change").columns, "documented", *manifest_columns, "full_history"
    )
