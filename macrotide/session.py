"""SparkSession configuration, shared scratch storage and concurrent job submission."""

import math
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from threading import Thread
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SQL_DEFAULTS = {
    # Archived records compress to about three bytes each, so size understates the work in a
    # file or shuffle block. Lower minimums keep all cores busy on moderately sized inputs.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # For the same reason, a default-sized input partition would hold 40 million records and spill when sorted.
    "spark.sql.files.maxPartitionBytes": "8m",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # No streaming query drops late rows, so state grows without bound and must be kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The signal query plans are deep: a single plan generates more classes than the default codegen cache
    # holds, and rendering the full plan or capturing the call site of each expression takes seconds.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the warehouse. Set resources through ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("macrotide").config(
        map=_STARTUP_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the recommended SQL settings that are not already set. None of them affects query results."""
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which must be accessible to every executor.

    The checkpoint directory may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="macrotide-")
        sc.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/macrotide/{prefix}-{uuid.uuid4().hex}"


def with_default_compression(
    spark: SparkSession, writer: DataFrameWriter
) -> DataFrameWriter:
    """Use Zstandard for Parquet unless the writer or session sets a codec. Other formats are unaffected."""
    return writer.option(
        "parquet.compression",
        spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd",
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so that the result survives executor loss."""
    path = new_scratch_path(df.sparkSession, prefix)
    with_default_compression(df.sparkSession, df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def compute_num_tasks(spark: SparkSession, num_items: int, items_per_task: int) -> int:
    """Return a task count that keeps the cores busy and gives each task at most about ``items_per_task`` items."""
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(math.ceil(num_items / items_per_task / parallelism), 1) * parallelism


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as model parameters. Uses Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that it can prune downstream operations."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = (
        f"cast(null as {field.dataType.simpleString()}) as `{field.name}`"
        for field in fields
    )
    return spark.sql(f"select {', '.join(columns)} where false")


def get_observed_metrics(
    observation: Observation, timeout_seconds: float = 30
) -> dict[str, Any]:
    """Return a completed action's observed metrics, or an empty dict on timeout (a busy driver may drop the event)."""
    metrics = {}
    thread = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    thread.start()
    thread.join(timeout_seconds)
    return dict(metrics)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
