"""Streaming jobs over files that land in the raw folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.plans.documents import find_rejected_responses, extract_response_records
from macrotide.session import run_concurrently
from macrotide.sources.raw_folder import MANIFEST_FILE, RESPONSE_FILE, add_path_columns
from macrotide.sources.store import TableStore
from macrotide.streaming.job import StreamingJob
from macrotide.streaming.tables import (
    DEFAULT_PARTITIONING,
    IncrementalTable,
    Partitioning,
    make_dedup_merge,
)
from macrotide.vocabulary import ECONOMY_KEYS, PROVIDER_OBSERVATION_KEYS


class LandedObservationsJob(StreamingJob):
    """Maintains the latest value of each landed observation and the number of ingestion batches containing it.

    Precedence follows the ingestion date in the file path, not arrival time. Malformed documents are
    quarantined and do not fail the stream.
    """

    name = "landed_view"
    reads = ("landed_files",)

    def __init__(
        self, store: TableStore, partitioning: Partitioning = DEFAULT_PARTITIONING
    ):
        super().__init__(store)
        self.view = IncrementalTable(
            self.store,
            "view",
            """economy_id bigint, provider string, series_id string, observation_date date,
               value double, ingested_at date, batches array<date>""",
            _merge_deliveries,
            partitioning.by_economy_and("observation_date"),
        )
        self.quarantine = IncrementalTable(
            self.store,
            "quarantine",
            "economy_id bigint, file_path string, reason string, content string",
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.store.spark,
            lambda: self.view.upsert(
                batch_id,
                derive_columns(
                    extract_response_records(rows), batches="array(ingested_at)"
                ),
            ),
            lambda: self.quarantine.upsert(batch_id, find_rejected_responses(rows)),
        )

    def result(self) -> DataFrame:
        return derive_columns(self.view.read(), n_batches="bigint(size(batches))").drop(
            "batches"
        )


class BatchCompletenessJob(StreamingJob):
    """Checks that each landed folder received both its response and its manifest within an hour of each other."""

    name = "batch_completeness"
    reads = ("landed_files",)
    _KEY = (*ECONOMY_KEYS, "folder")

    def __init__(
        self, store: TableStore, partitioning: Partitioning = DEFAULT_PARTITIONING
    ):
        super().__init__(store)
        self.folders = IncrementalTable(
            self.store,
            "folders",
            "economy_id bigint, folder string, response_at timestamp_ntz, manifest_at timestamp_ntz, status string",
            make_dedup_merge(self._KEY),
            partitioning.by_economy(),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        files_df = add_path_columns(stream).filter(
            F.isnotnull("folder")
            & F.col("file_name").isin(RESPONSE_FILE, MANIFEST_FILE)
        )
        arrival_aggs = {
            column: F.max(F.when(F.col("file_name") == file_name, F.col("modified_at")))
            for column, file_name in {
                "response_at": RESPONSE_FILE,
                "manifest_at": MANIFEST_FILE,
            }.items()
        }
        status = """case when response_at is null then 'no_response'
                         when manifest_at is null then 'no_manifest'
                         when abs(response_at - manifest_at) > interval 1 hour then 'late'
                         else 'complete' end"""
        return derive_columns(
            files_df.groupBy(*self._KEY).agg(*alias_columns(arrival_aggs)),
            status=status,
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self.folders.upsert(batch_id, rows)

    def result(self) -> DataFrame:
        return self.folders.read()


def _merge_deliveries(rows: DataFrame) -> DataFrame:
    """Return each observation's latest value and distinct ingestion dates. That set grows by at most one per day."""
    merged_df = (
        derive_columns(rows, batch="explode(batches)")
        .groupBy(*PROVIDER_OBSERVATION_KEYS)
        .agg(
            *alias_columns(
                newest="max(struct(ingested_at, value))",
                batches="collect_set(batch)",
                increment="max(increment)",
            )
        )
    )
    return merged_df.select(
        *PROVIDER_OBSERVATION_KEYS, "newest.*", "batches", "increment"
    )
