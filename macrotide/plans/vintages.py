"""Data vintages: revision history and point-in-time views of the observations."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.operators.versions import (
    build_version_history,
    keep_greatest,
    flag_changes,
)
from macrotide.plans.staging import VALUE_PRECEDENCE, repartition_by_series
from macrotide.session import compute_num_tasks
from macrotide.vocabulary import OBSERVATION_KEYS

FETCHED_RECORD_KEY = (*OBSERVATION_KEYS, "ingested_at")
# Records compress so well that tasks sized by shuffle bytes would each sort many millions of rows and spill.
_RECORDS_PER_TASK = 500_000


def fetched_values(records: DataFrame, count: int | None = None) -> DataFrame:
    """Deduplicate to one record per series, date and fetch. Comparing fetches then needs no further shuffle or sort.

    Counts the records eagerly unless ``count`` provides an approximate row count.
    """
    num_partitions = compute_num_tasks(
        records.sparkSession,
        records.count() if count is None else count,
        _RECORDS_PER_TASK,
    )
    return keep_greatest(
        repartition_by_series(records, num_partitions),
        FETCHED_RECORD_KEY,
        VALUE_PRECEDENCE,
    )


def vintage_history(fetched: DataFrame) -> DataFrame:
    """Return every version of each observation with its validity period."""
    return build_version_history(
        fetched, OBSERVATION_KEYS, "ingested_at"
    ).withColumnRenamed("n_rows", "n_fetches")


def find_revisions(fetched: DataFrame) -> DataFrame:
    """Return revisions to previously delivered observations, classified as ``changed``, ``blanked`` or ``filled``."""
    revised = flag_changes(fetched, OBSERVATION_KEYS, "ingested_at").filter(
        "is_revised"
    )
    return revised.select(
        *OBSERVATION_KEYS,
        *alias_columns(
            revised_at="ingested_at",
            old_value="previous_value",
            new_value="value",
            kind="case when value is null then 'blanked' when previous_value is null then 'filled' else 'changed' end",
        ),
    )


def build_point_in_time_view(records: DataFrame, as_of: date) -> DataFrame:
    """Return the values known on ``as_of`` alongside the current values, computing both in a single pass."""
    record = F.struct(*VALUE_PRECEDENCE)
    latest = records.groupBy(*OBSERVATION_KEYS).agg(
        *alias_columns(
            past=F.max(F.when(F.col("ingested_at") <= as_of, record)),
            present=F.max(record),
        )
    )
    compared = derive_columns(
        latest.filter("past is not null"),
        ingested_at="past.ingested_at",
        value_then="past.value",
        value_now="present.value",
        was_revised="not (past.value <=> present.value)",
    )
    return compared.drop("past", "present")
