"""Queries that run each streaming job over a replay of the archived tables until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from macrotide.queries.common import load_inputs, open_store
from macrotide.streaming.job import StreamingJob
from macrotide.streaming.landings import BatchCompletenessJob, LandedObservationsJob
from macrotide.streaming.observations import (
    CurrentObservationsJob,
    MonthlyMeansJob,
    RegimeRefreshJob,
    RevisionLogJob,
)
from macrotide.streaming.requests import FetchHealthJob
from macrotide.streaming.sources import replay_table_stream


def stream_current_view(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain the current view of all statistics as records arrive in any order."""
    return _run_replay(CurrentObservationsJob, spark, data_dir, store)


def stream_monthly_means(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain monthly means and month-end values, updating them as revisions arrive."""
    return _run_replay(MonthlyMeansJob, spark, data_dir, store)


def stream_revision_log(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain the log of revised values, correcting it when batches arrive out of order."""
    return _run_replay(RevisionLogJob, spark, data_dir, store)


def stream_regime_refresh(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Refresh each economy's monthly labels as statistics and prices arrive."""
    return _run_replay(RegimeRefreshJob, spark, data_dir, store)


def stream_raw_folder(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally merge documents from both providers into a current view as they land."""
    return _run_replay(LandedObservationsJob, spark, data_dir, store)


def stream_batch_completeness(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Match each landed response to its manifest to detect partially landed batches."""
    return _run_replay(BatchCompletenessJob, spark, data_dir, store)


def stream_fetch_health(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count provider request attempts, retries and failures per ten-minute window."""
    return _run_replay(FetchHealthJob, spark, data_dir, store)


def _run_replay(
    job: type[StreamingJob], spark: SparkSession, data_dir: str, store: str | None
) -> DataFrame:
    inputs = load_inputs(spark, data_dir)
    return job(open_store(spark, store)).catch_up(
        *(replay_table_stream(inputs, table) for table in job.reads)
    )
