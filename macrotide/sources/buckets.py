"""Bucketed, sorted Parquet directories, which allow joins and windows on the bucket keys without a shuffle.

Spark supports bucketing only through its catalog. A table is registered there only while a directory is being
written or opened, so no persistent metastore is required. The tables are external, so dropping one deletes no files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


class BucketSpec(NamedTuple):
    """Bucketing layout: rows are hashed by ``keys`` into ``count`` buckets, and each file is sorted by ``order``."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    count: int

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to one bucket per task. Spark skips the shuffle if the input is already bucketed this way."""
        return df.repartition(self.count, *self.keys)

    def save(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        """Write a new bucketed directory. Each task writes one file per bucket for which it has rows."""
        with _temporary_catalog_table(spark) as name:
            writer.bucketBy(self.count, *self.keys).sortBy(*self.order).option(
                "path", path
            ).saveAsTable(name)

    def open(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a directory that was written with this bucket spec."""
        with _temporary_catalog_table(spark) as name:
            spark.sql(
                f"""create table {name} ({schema.toDDL()}) using parquet options (recursiveFileLookup true)
                clustered by ({", ".join(self.keys)}) sorted by ({", ".join(self.order)}) into {self.count} buckets
                location {path!r}"""
            )
            return spark.table(name)


def max_bucket_count(spark: SparkSession, needed: int = 1) -> int:
    """Return the larger of the shuffle partition count and ``needed``, capped at Spark's bucket limit."""
    num_buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), needed)
    return min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    name = f"macrotide_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"drop table if exists {name}")
