"""Ingest files landed in the raw folder and maintain the current values for both providers.

Malformed responses, responses in an invalid folder and records without a parseable date are written to
``quarantined_responses``.
"""

from pyspark.sql import DataFrame, SparkSession

from macrotide.plans import documents
from macrotide.plans.provenance import MERGE_KEY, upsert_values
from macrotide.session import run_concurrently
from macrotide.sources.buckets import BucketSpec, max_bucket_count
from macrotide.sources.raw_folder import RawFolder
from macrotide.sources.store import TableStore

CURRENT_VALUES_TABLE = "current_values"
_QUARANTINE_TABLE = "quarantined_responses"


def import_files(files_df: DataFrame, store: TableStore) -> DataFrame:
    """Write files to the raw folder and return the records read back from it."""
    landed_df = RawFolder(store).land(files_df)
    store.write(_QUARANTINE_TABLE, documents.find_rejected_responses(landed_df))
    return documents.extract_response_records(landed_df)


def write_current_values(values_df: DataFrame, store: TableStore) -> DataFrame:
    """Write both providers' current values to ``current_values``, bucketed by the merge key."""
    bucket_spec = _get_view_buckets(store.spark)
    return store.write_bucketed(
        CURRENT_VALUES_TABLE, bucket_spec.arrange(values_df), bucket_spec
    )


def read_current_values(store: TableStore) -> DataFrame:
    """Read ``current_values`` as a bucketed table."""
    return store.read_bucketed(CURRENT_VALUES_TABLE, _get_view_buckets(store.spark))


def upsert_landed_files(
    current_df: DataFrame, files_df: DataFrame, store: TableStore
) -> DataFrame:
    """Upsert the files' records into both providers' current values and write the result to ``current_values``.

    ``current_df`` may be the stored table itself, which is replaced atomically. In that case only the incoming
    records are shuffled: each task reads, merges and rewrites one bucket.
    """
    bucket_spec = _get_view_buckets(store.spark)
    merged_df, _ = run_concurrently(
        store.spark,
        lambda: store.write_bucketed(
            CURRENT_VALUES_TABLE,
            upsert_values(bucket_spec.arrange(current_df), files_df),
            bucket_spec,
        ),
        lambda: store.write(
            _QUARANTINE_TABLE, documents.find_rejected_responses(files_df)
        ),
    )
    return merged_df


def _get_view_buckets(spark: SparkSession) -> BucketSpec:
    return BucketSpec(MERGE_KEY, MERGE_KEY, max_bucket_count(spark))
