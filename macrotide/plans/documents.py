"""Parse the responses, metadata documents and manifests in the raw folder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.functions.documents import parse_json_object, string_fields_ddl
from macrotide.functions.text import (
    parse_date_sql,
    read_date,
    read_integer,
    parse_utc_timestamp,
)
from macrotide.plans.staging import parse_records
from macrotide.sources.inputs import SCHEMAS
from macrotide.sources.raw_folder import (
    MANIFEST_FILE,
    METADATA_FILE,
    RESPONSE_FILE,
    add_path_columns,
)
from macrotide.vocabulary import BATCH_KEYS, ECONOMY_KEYS, STATISTICS, TARGET_KEYS

_RECORD_FIELDS = string_fields_ddl(["date", "value", "realtime_start", "realtime_end"])
RESPONSE_FIELDS = f"observations array<struct<{_RECORD_FIELDS}>>"
REJECTED_SCHEMA = "economy_id bigint, file_path string, reason string, content string"

# The series id must be exactly one path segment.
_IS_VALID_FOLDER = (
    "ingested_at is not null and series_id <> '' and not contains(series_id, '/')"
)

_MANIFEST_TEXT_FIELDS = (
    *("endpoint", "retrieved_at", "sha256", "symbol"),
    *("title", "units", "frequency_short", "seasonal_adjustment_short", "last_updated"),
)
# Statistics request parameters, followed by share price request parameters.
_REQUEST_FIELDS = string_fields_ddl(
    ["series_id", "file_type", "observation_start", "symbol", "start"]
)
_MANIFEST_FIELDS = f"""
    {string_fields_ddl([*_MANIFEST_TEXT_FIELDS, "n_observations", "observation_start", "observation_end"])},
    request_params struct<{_REQUEST_FIELDS}>"""


def filter_batch_documents(files: DataFrame, file_name: str) -> DataFrame:
    """Add path columns and keep the files named ``file_name`` whose batch folder has a valid date."""
    return add_path_columns(files).filter(
        (F.col("file_name") == file_name) & F.isnotnull("ingested_at")
    )


def filter_valid_documents(files: DataFrame, file_name: str) -> DataFrame:
    """Return the rows of ``filter_batch_documents`` whose series id is a single non-empty path segment."""
    return filter_batch_documents(files, file_name).filter(_IS_VALID_FOLDER)


def is_batch_file() -> Column:
    """Return a predicate matching the three batch documents directly inside a valid folder. Requires path columns."""
    return F.col("file_name").isin(
        RESPONSE_FILE, METADATA_FILE, MANIFEST_FILE
    ) & F.expr(_IS_VALID_FOLDER)


def add_record_count(located: DataFrame) -> DataFrame:
    """Add ``n_records``, the number of rows each batch file yields in ``extract_response_records``."""
    records = F.when(
        F.col("file_name") == RESPONSE_FILE,
        parse_json_object("file_text", RESPONSE_FIELDS)["observations"],
    )
    n_valid_dates = (
        f"array_size(filter(_dates, text -> {parse_date_sql('text')} is not null))"
    )
    return derive_columns(
        derive_columns(located, _dates=records["date"]),
        n_records=f"bigint(coalesce({n_valid_dates}, 0))",
    ).drop("_dates")


def extract_response_records(files: DataFrame) -> DataFrame:
    """Extract typed records from both providers' responses, without deduplicating.

    The series id and ingestion date come from the file path, never from the document.
    """
    return parse_responses(filter_valid_documents(files, RESPONSE_FILE))


def text_records_in(responses: DataFrame) -> DataFrame:
    """Explode responses with path columns into raw string records, with the archive's columns plus the provider."""
    record_columns = F.inline(
        parse_json_object("file_text", RESPONSE_FIELDS)["observations"]
    )
    raw_records = responses.select(*TARGET_KEYS, "ingested_at", record_columns)
    return raw_records.withColumnsRenamed({"date": "obs_date", "value": "obs_value"})


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse responses with path columns into typed records."""
    typed_records = parse_records(text_records_in(responses))
    return typed_records.select(
        *TARGET_KEYS,
        "ingested_at",
        "observation_date",
        "value",
        "realtime_start",
        "realtime_end",
    )


def find_rejected_responses(files: DataFrame) -> DataFrame:
    """Return the files and records that ``extract_response_records`` drops, with the ``reason`` and offending ``content``.

    ``bad_folder`` and ``broken_document`` produce one row per file; ``unreadable_date``
    produces one row per affected record.
    """
    responses = derive_columns(
        add_path_columns(files).filter(F.col("file_name") == RESPONSE_FILE),
        document=parse_json_object("file_text", RESPONSE_FIELDS),
    )
    classified = derive_columns(
        responses,
        reason=f"""case when not ({_IS_VALID_FOLDER}) then 'bad_folder'
                       when document is null then 'broken_document'
                       else 'unreadable_date' end""",
    )
    # Represent a fully rejected file as a single placeholder record with a null date.
    records = classified.select(
        *ECONOMY_KEYS,
        "file_path",
        "reason",
        *alias_columns(
            whole_file="if(reason = 'unreadable_date', null, file_text)",
            records="if(reason = 'unreadable_date', document.observations, array(null))",
        ),
    )
    rejected = derive_columns(
        records, record="explode(coalesce(records, array()))"
    ).filter(F.isnull(read_date("record.date")))
    return rejected.select(
        *ECONOMY_KEYS,
        "file_path",
        "reason",
        *alias_columns(content="coalesce(whole_file, to_json(record))"),
    )


def metadata_documents(files: DataFrame) -> DataFrame:
    """Return the statistics provider's metadata documents in the archive's ``series_metadata`` schema."""
    return payloads_in(
        filter_valid_documents(files, METADATA_FILE).filter(
            F.col("provider") == STATISTICS
        )
    )


def payloads_in(located: DataFrame) -> DataFrame:
    """Project metadata documents with path columns onto the archive's ``series_metadata`` schema."""
    return located.select(*BATCH_KEYS, *alias_columns(payload="file_text"))


def extract_manifests(files: DataFrame) -> DataFrame:
    """Return one typed row per batch manifest. All parsed fields are null unless it is a complete JSON object."""
    return parse_manifests(filter_valid_documents(files, MANIFEST_FILE))


def parse_manifests(located: DataFrame) -> DataFrame:
    """Parse manifests with path columns into typed fields."""
    parsed = derive_columns(
        located, manifest=parse_json_object("file_text", _MANIFEST_FIELDS)
    )
    typed_columns = alias_columns(
        is_complete="manifest is not null",
        n_observations=read_integer("manifest.n_observations"),
        observation_start=read_date("manifest.observation_start"),
        observation_end=read_date("manifest.observation_end"),
    )
    text_columns = (
        f"manifest.{name}" for name in (*_MANIFEST_TEXT_FIELDS, "request_params")
    )
    return parsed.select(*TARGET_KEYS, "ingested_at", *typed_columns, *text_columns)


def to_archive_rows(located: DataFrame, table: str) -> DataFrame:
    """Convert statistics batch files with path columns into rows of ``table``, one of ``ARCHIVE_TABLES``."""
    file_name, parser = _ARCHIVE_PARSERS[table]
    return parser(located.filter(F.col("file_name") == file_name)).to(
        StructType.fromDDL(SCHEMAS[table])
    )


def _parse_archive_manifests(located: DataFrame) -> DataFrame:
    return derive_columns(
        parse_manifests(located), retrieved_at=parse_utc_timestamp("retrieved_at")
    )


_ARCHIVE_PARSERS = {
    "raw_observations": (RESPONSE_FILE, text_records_in),
    "series_metadata": (METADATA_FILE, payloads_in),
    "batch_manifests": (MANIFEST_FILE, _parse_archive_manifests),
}
ARCHIVE_TABLES = tuple(_ARCHIVE_PARSERS)
