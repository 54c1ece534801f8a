"""Data quality checks on raw archived records, including superseded and duplicate ones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.functions.text import MISSING_MARKER, read_date, read_number
from macrotide.operators.reshaping import stack_columns, tag_matches
from macrotide.plans.staging import parse_records
from macrotide.vocabulary import BATCH_KEYS, SERIES_KEYS


def count_field_problems(raw: DataFrame) -> DataFrame:
    """Count ``null``, ``unreadable`` and ``missing_marker`` values per series and field, with first and last ingestion dates."""
    problems = {
        "obs_date": _classify_problem("obs_date", read_date("obs_date")),
        "obs_value": F.when(
            F.col("obs_value") == MISSING_MARKER, "missing_marker"
        ).otherwise(_classify_problem("obs_value", read_number("obs_value"))),
        "realtime_start": _classify_problem(
            "realtime_start", read_date("realtime_start")
        ),
        "realtime_end": _classify_problem("realtime_end", read_date("realtime_end")),
    }
    problem_records = raw.filter(F.isnotnull(F.coalesce(*problems.values())))
    return (
        stack_columns(problem_records, BATCH_KEYS, "column_name", "problem", problems)
        .filter("problem is not null")
        .groupBy(*SERIES_KEYS, "column_name", "problem")
        .agg(
            *alias_columns(
                n_rows="count(*)",
                first_ingested_at="min(ingested_at)",
                last_ingested_at="max(ingested_at)",
            )
        )
    )


def find_duplicate_dates(raw: DataFrame) -> DataFrame:
    """Return dates that are duplicated within a batch, flagging those whose raw values conflict.

    A batch is a single response, so it fits in one task. All steps reuse one shuffle by batch; only duplicates are grouped.
    """
    partitioned = (
        raw.filter("obs_date is not null")
        .select(*BATCH_KEYS, "obs_date", "obs_value")
        .repartition(*BATCH_KEYS)
    )
    with_counts = derive_columns(
        partitioned,
        n_rows=F.count("*").over(Window.partitionBy(*BATCH_KEYS, "obs_date")),
    )
    value_counts = (
        with_counts.filter("n_rows > 1")
        .groupBy(*BATCH_KEYS, "obs_date", "obs_value")
        .count()
    )
    duplicates = value_counts.groupBy(*BATCH_KEYS, "obs_date").agg(
        *alias_columns(n_rows=F.sum("count"), n_values="count(*)")
    )
    return derive_columns(duplicates, is_conflict="n_values > 1")


def find_inconsistent_dates(raw: DataFrame) -> DataFrame:
    """Count records dated after ingestion (``after_fetch``) or with an inverted validity period (``validity_reversed``)."""
    rules = {
        "after_fetch": "observation_date > ingested_at",
        "validity_reversed": "realtime_end < realtime_start",
    }
    violations = tag_matches(parse_records(raw), "rule", rules)
    return violations.groupBy(*BATCH_KEYS, "observation_date", "rule").agg(
        *alias_columns(n_rows="count(*)")
    )


def _classify_problem(field: str, parsed: Column) -> Column:
    return F.when(F.isnull(field), "null").when(F.isnull(parsed), "unreadable")
