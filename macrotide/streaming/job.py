"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from macrotide.operators.reshaping import union_all
from macrotide.session import apply_defaults
from macrotide.sources.store import TableStore


class StreamingJob(ABC):
    """Incrementally maintains a stored result from streaming input.

    No job sets a watermark: a revision can apply to a date decades ago, so late data is never dropped.
    The checkpoint is stored next to the job's tables, so a job restarted on the same store resumes
    where it stopped. The state store defaults to RocksDB unless the session configures another provider.

    Attributes:
        name: The job's directory under ``streams/`` in the store.
        reads: The names of the input tables, in the order the job expects their streams.
    """

    name: str
    reads: tuple[str, ...]

    def __init__(self, store: TableStore):
        self.store = TableStore(
            apply_defaults(store.spark), f"{store.root}/streams/{self.name}"
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose new and updated rows form each micro-batch."""
        return union_all(streams)

    @abstractmethod
    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last micro-batch."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query with the given trigger, such as ``processingTime="5 minutes"``."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )
        return (
            writer.option("checkpointLocation", f"{self.store.root}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.result()
