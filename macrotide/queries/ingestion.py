"""Queries for series configuration, fetching and landing raw data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from macrotide.jobs import archive, backfill, compaction, ingest, landed, lookups
from macrotide.plans import catalog, documents, ingestion, metadata
from macrotide.queries.common import RUN_DATE, files_in, load_inputs, open_store
from macrotide.settings import MODES, RunOptions


def fetch_targets(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the distinct series to fetch with their cadences, and report entries without a known cadence."""
    entries = load_inputs(spark, data_dir)["series_entries"]
    open_store(spark, store).write(
        "reports/unscheduled_entries", catalog.find_unscheduled_entries(entries)
    )
    return catalog.fetch_targets(entries)


def series_catalog(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Publish each economy's configured series and their unlisted inputs as CSV, and read the result back."""
    return lookups.publish_catalog(
        load_inputs(spark, data_dir)["series_entries"], open_store(spark, store)
    )


def rule_tables(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Publish the five label and threshold tables as CSV, and read the indicators table back."""
    return lookups.publish_rule_tables(
        load_inputs(spark, data_dir)["rule_entries"], open_store(spark, store)
    )["indicators"]


def refresh_plan(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    cadence: str | None = None,
) -> DataFrame:
    """Return a dry-run plan showing what each ingestion mode would fetch or skip, and from which date."""
    options = RunOptions(run_date, cadence)
    inputs = load_inputs(spark, data_dir)
    targets = catalog.fetch_targets(inputs["series_entries"])
    return ingestion.refresh_plan(targets, inputs["landed_files"], options, MODES)


def ingest_statistics(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    store: str | None = None,
) -> DataFrame:
    """Land the run date's statistics responses with their manifests, and return the status of each target."""
    report = ingest.ingest_statistics(
        load_inputs(spark, data_dir), open_store(spark, store), RunOptions(run_date)
    )
    return report.drop("failure")


def ingest_equities(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Land each share index download as a single document with a manifest."""
    return ingest.ingest_equities(
        load_inputs(spark, data_dir), open_store(spark, store)
    )


def backfill_full_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Land the full-history refetches, and return the history added or revised for each series."""
    return backfill.backfill(load_inputs(spark, data_dir), open_store(spark, store))


def read_raw_folder(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Read all landed responses from the gzipped raw folder as typed records."""
    return landed.import_files(
        load_inputs(spark, data_dir)["landed_files"], open_store(spark, store)
    )


def archive_landed_batches(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load the verified landed statistics into the three archive tables, and summarise every archived batch."""
    return archive.archive_and_summarize(
        load_inputs(spark, data_dir), open_store(spark, store)
    )


def compact_raw_folder(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    store: str | None = None,
) -> DataFrame:
    """Compact the landed batch files, optionally for one ingestion date, and summarise each file as read back."""
    return compaction.compact_landed(
        load_inputs(spark, data_dir)["landed_files"], open_store(spark, store), day
    )


def redact_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request log with access keys and payloads removed, so that it is safe to publish."""
    return ingestion.redacted_requests(
        load_inputs(spark, data_dir)["provider_responses"]
    )


def catalog_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog series by economy and role."""
    return catalog.count_by_role(
        catalog.series_catalog(load_inputs(spark, data_dir)["series_entries"])
    )


def unscheduled_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return configuration entries that are never fetched because their cadence is missing or unknown."""
    return catalog.find_unscheduled_entries(
        load_inputs(spark, data_dir)["series_entries"]
    )


def landed_manifests(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Parse each landed batch's manifest into typed provenance columns."""
    return documents.extract_manifests(files_in(spark, data_dir, store))


def landed_metadata(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the latest description of each series from the landed metadata documents."""
    return metadata.get_latest_descriptions(
        documents.metadata_documents(files_in(spark, data_dir, store))
    )
