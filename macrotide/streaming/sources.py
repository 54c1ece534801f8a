"""Streaming readers for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from macrotide.session import new_scratch_path
from macrotide.sources.inputs import SCHEMAS, ParquetInputs


def read_table_stream(
    inputs: ParquetInputs, table: str, files_per_increment: int | None = None
) -> DataFrame:
    """Stream an input table as Parquet files arrive in its directory."""
    if any(file.endswith(f"/{table}.parquet") for file in inputs[table].inputFiles()):
        raise ValueError(
            f"{inputs.path(table)} is a single file, but a stream needs a directory"
        )
    return _read_file_stream(
        inputs.spark, table, inputs.path(table), files_per_increment
    )


def replay_table_stream(
    inputs: ParquetInputs, table: str, num_batches: int = 3
) -> DataFrame:
    """Replay an archived table in roughly ``num_batches`` micro-batches to backfill a job.

    A table with enough files is streamed in place. Otherwise it is first split in the shared scratch directory.
    """
    df, folder = inputs[table], inputs.path(table)
    if len(df.inputFiles()) < max(num_batches, 2):
        folder = new_scratch_path(inputs.spark, f"replay-{table}")
        # Small row groups let all cores read in parallel even when a micro-batch has only a few files.
        writer = df.write.option("parquet.block.row.count.limit", 50_000)
        writer.option("maxRecordsPerFile", math.ceil(df.count() / num_batches)).parquet(
            folder
        )
        df = inputs.spark.read.schema(df.schema).parquet(folder)
    return _read_file_stream(
        inputs.spark, table, folder, math.ceil(len(df.inputFiles()) / num_batches)
    )


def _read_file_stream(
    spark: SparkSession, table: str, folder: str, files_per_increment: int | None
) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_increment:
        reader = reader.option("maxFilesPerTrigger", files_per_increment)
    # By default Spark ignores files more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(folder)
