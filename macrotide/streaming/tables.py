"""Merge-on-read tables that a stream updates one micro-batch at a time."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macrotide.operators.selection import JoinPrefilter
from macrotide.operators.versions import keep_greatest
from macrotide.sources.store import TableStore

Transform = Callable[[DataFrame], DataFrame]

# Number of pending change sets that triggers compaction of a partition into a new snapshot.
CHANGES_PER_SNAPSHOT = 16


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def make_dedup_merge(
    keys: Sequence[str], order_by: Sequence[str] = ("increment",)
) -> Transform:
    """Return a merge function that deduplicates by key, keeping the most recently written row by default."""
    return lambda rows: keep_greatest(rows, keys, order_by)


@dataclass(frozen=True)
class Partitioning:
    """Partitions a job's state into ``buckets`` hash buckets of economies and date ranges of ``years`` years.

    Finer partitions make small micro-batches cheaper, but large ones write more files.
    Do not change these settings for an existing store.
    """

    buckets: int = 4
    years: int = 5

    def by_economy(self) -> str:
        """Return a SQL expression that partitions by economy."""
        return f"pmod(hash(economy_id), {self.buckets})"

    def by_economy_and(self, date_col: str) -> str:
        """Return a SQL expression that partitions by economy and a date column."""
        return f"concat({self.by_economy()}, '-', year({date_col}) div {self.years} * {self.years})"


DEFAULT_PARTITIONING = Partitioning()


class UpsertResult(NamedTuple):
    """The stored rows of a micro-batch and the partitions they were written to."""

    rows: DataFrame
    partitions: frozenset[str]


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read Parquet table with upserts. Each partition is stored as a snapshot plus later changes.

    An upsert writes only its own rows. A read scans only the requested partitions and merges their pending
    changes. Once an affected partition has enough pending changes, the upsert compacts it into a new snapshot.
    Changes are versioned by micro-batch ID, so replaying a micro-batch is a no-op.

    Attributes:
        schema: The table schema as DDL. Stored rows also carry their micro-batch ID in the ``increment`` column.
        merge: Reduces the rows for each key to its current state. By default the table is append-only.
        partition: A SQL partition expression, which must be equal for all rows with the same key.
            By default, consecutive micro-batches share a partition.
    """

    store: TableStore
    name: str
    schema: str
    merge: Transform = _identity
    partition: str = f"increment div {CHANGES_PER_SNAPSHOT}"

    def upsert(self, batch_id: int, rows: DataFrame) -> UpsertResult:
        """Upsert a micro-batch, skipping the write if ``batch_id`` has already been committed."""
        if all(
            version.number != batch_id
            for version in self.store.versions(f"{self.name}/changes")
        ):
            self._write(
                "changes", rows.withColumn("increment", F.lit(batch_id)), batch_id
            )
        batch_partitions = self.store.partitions(
            f"{self.name}/changes", number=batch_id
        )
        partition_values = frozenset(part.value for part in batch_partitions)

        folders_to_compact = [
            folder
            for snapshot, pending in self._folders(partition_values)
            if len(pending) >= CHANGES_PER_SNAPSHOT
            for folder in snapshot + pending
        ]
        if folders_to_compact:
            self._write(
                "snapshots", self.merge(self._scan(folders_to_compact)), batch_id
            )
        return UpsertResult(
            self._scan(part.folder for part in batch_partitions).drop("increment"),
            partition_values,
        )

    def read(
        self,
        prefilter: JoinPrefilter | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions and the keys matching ``prefilter``."""
        stored_df = self._scan(
            folder
            for snapshot, pending in self._folders(partitions)
            for folder in snapshot + pending
        )
        merged_df = (
            prefilter.reduced(stored_df, self.merge)
            if prefilter
            else self.merge(stored_df)
        )
        return merged_df.to(StructType.fromDDL(self.schema))

    def _folders(
        self, partitions: Collection[str] | None
    ) -> list[tuple[list[str], list[str]]]:
        """Return each partition's latest snapshot directory, if any, and its uncompacted change directories."""
        snapshots = {
            part.value: part
            for part in self.store.partitions(f"{self.name}/snapshots", partitions)
        }
        pending = defaultdict(list, {value: [] for value in snapshots})
        for part in self.store.partitions(f"{self.name}/changes", partitions):
            if (
                part.value not in snapshots
                or part.number > snapshots[part.value].number
            ):
                pending[part.value].append(part.folder)
        return [
            ([snapshots[value].folder] if value in snapshots else [], pending[value])
            for value in pending
        ]

    def _write(self, subdir: str, rows: DataFrame, batch_id: int) -> None:
        partitioned_df = (
            rows.to(self._stored_schema())
            .withColumn("part", F.expr(self.partition))
            .hint("rebalance", "part")
        )
        self.store.commit(
            f"{self.name}/{subdir}",
            partitioned_df.write.format("parquet").partitionBy("part"),
            batch_id,
        )

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        return self.store.spark.read.schema(self._stored_schema()).parquet(
            *folders, recursiveFileLookup=True
        )

    def _stored_schema(self) -> StructType:
        return StructType.fromDDL(f"{self.schema}, increment bigint")
