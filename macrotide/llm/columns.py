"""Shared column expressions and join helpers. They use only Spark built-ins, so no Python runs on the executors."""

from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def document_key() -> Column:
    """Return a null-free key that identifies and orders documents, even when ids are null or duplicated."""
    return F.struct(
        F.isnull("doc_id").alias("anonymous"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.xxhash64("text").alias("variant"),
    )


def doc_id_from_key(key: Column) -> Column:
    """Extract the original ``doc_id`` from a document key."""
    return F.when(~key["anonymous"], key["id"])


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Add or replace the columns that ``derive`` builds from ``value``, which is evaluated once per row."""
    temp_col = unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(derive(F.col(temp_col))))
        .drop(temp_col)
    )


def with_struct_fields(df: DataFrame, struct: Column, *fields: str) -> DataFrame:
    """Add or replace a column for each of the named fields of a struct."""
    return with_derived_columns(
        df, struct, lambda value: {field: value[field] for field in fields}
    )


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join ``lookup_df`` on ``key``, attaching the matching row as a struct, or null if there is no match.

    Returns the joined DataFrame and the name of the struct column.
    """
    # Compute the join key as its own column before the shuffle, so the text it derives from need not be shuffled.
    key_col = unique_column_name(df, "key")
    match_col = unique_column_name(df, "found")
    struct_df = lookup_df.select(F.struct("*").alias(match_col))
    return (
        df.withColumn(key_col, key)
        .join(struct_df, F.col(key_col) == F.col(match_col)["key"], "left")
        .drop(key_col),
        match_col,
    )


def allow_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Discard an aggregate's partitioning so that joining it back on its grouping key can use skew join handling.

    Spark splits a skewed join key across tasks only if it shuffles both sides for that join.
    """
    return aggregated_df.hint("rebalance")


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent half-open ``(start, stop)`` spans, returning them in sorted order.

    Starts and stops are sorted independently. A merged span ends wherever the next start exceeds the current stop.
    """

    def merge_sorted(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        stops = endpoints["stops"]
        merged_starts = F.filter(
            starts,
            lambda start, i: F.coalesce(start > F.get(stops, i - 1), F.lit(True)),
        )
        merged_stops = F.filter(
            stops, lambda stop, i: F.coalesce(F.get(starts, i + 1) > stop, F.lit(True))
        )
        return F.arrays_zip(merged_starts, merged_stops).cast(SPANS_TYPE)

    return bind_once(
        F.struct(
            F.sort_array(spans["start"]).alias("starts"),
            F.sort_array(spans["stop"]).alias("stops"),
        ),
        merge_sorted,
    )


def total_span_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def map_span_gaps(
    spans: Column, length: Column, gap_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``gap_fn(start, stop)`` to each gap in ``0..length`` before, between and after sorted, disjoint spans."""
    return F.zip_with(
        F.array_prepend(spans["stop"], F.lit(0)),
        F.array_append(spans["start"], length),
        gap_fn,
    )


def bounded_sample(df: DataFrame, limit: int, *key_cols: str) -> DataFrame:
    """Sample the rows whose ``key_cols`` hash is among the ``limit`` smallest, without shuffling the rows."""
    key_hash = F.xxhash64(*key_cols)
    smallest_hashes_df = df.select(key_hash.alias("draw")).orderBy("draw").limit(limit)
    return df.filter(
        key_hash <= F.lit(smallest_hashes_df.agg(F.max("draw")).first()[0]).cast("long")
    )
