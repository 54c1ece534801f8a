"""Temporary storage for the intermediate tables of multi-step jobs."""

from collections.abc import Iterable
from types import TracebackType
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from macrotide.session import materialize, new_scratch_path

# Enabled for the duration of a job unless already set: clean up shuffle files after each step, and split skewed
# join partitions even if that forces an extra shuffle in the next operator.
_SPARK_CONF_FLAGS = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)


class ScratchDir:
    """A per-job temporary directory under ``spark.checkpoint.dir``, deleted when the ``with`` block exits.

    Each step is written to the directory and read back, so losing an executor recomputes at most one step, and
    shuffle files are not needed after the step that produced them.
    """

    def __init__(self, spark: SparkSession, job_name: str):
        self._spark, self._purpose = spark, job_name
        self._folder = new_scratch_path(spark, job_name)
        self._tables = 0

    def __enter__(self) -> Self:
        self._switched = [
            key for key in _SPARK_CONF_FLAGS if self._spark.conf.get(key, None) is None
        ]
        for key in self._switched:
            self._spark.conf.set(key, "true")
        return self

    def __exit__(
        self,
        kind: type | None,
        exc_value: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        for key in self._switched:
            self._spark.conf.unset(key)
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the scratch directory and read it back. The result is valid until the block exits."""
        return self.gathered([df])

    def gathered(self, dfs: Iterable[DataFrame]) -> DataFrame:
        """Append one or more DataFrames with the same schema to a scratch table, in order, and read it back."""
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        for df in dfs:
            df.write.mode("append").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize the job's result outside the scratch directory so that it survives cleanup."""
        return materialize(df, f"{self._purpose}-result")
