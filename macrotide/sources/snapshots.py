"""Snapshots, which record the data files of all tables in a build and the inputs they were built from.

A snapshot's manifest is a single small document that is written last, so all tables are committed atomically.
Data files are immutable, and snapshots share the files that a build did not need to rewrite.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from macrotide.session import create_empty_df
from macrotide.settings import SignalSettings, Timeline

# A complete warehouse has two extra metadata tables: the processed input batches and the economies in each file.
LEDGER, FILE_INDEX = "input_batches", "file_index"


@dataclass(frozen=True)
class BuildRecord:
    """Settings and input state that a snapshot was built from.

    Attributes:
        run_date: Logical date used by the data tests, if they ran.
        as_of: Latest ingestion date included, for a point-in-time build.
        landed_through: Latest arrival date of the included ``landed_files``, if any.
        store_state: Identifies the deliveries and archive that were in the store.
    """

    settings: SignalSettings
    timeline: Timeline
    run_date: date | None
    as_of: date | None
    landed_through: date | None
    store_state: str

    @classmethod
    def from_document(cls, document: dict) -> "BuildRecord":
        """Deserialize a record from a manifest, where dates are stored as ISO strings."""
        date_strings = (
            document[name] for name in ("run_date", "as_of", "landed_through")
        )
        return cls(
            SignalSettings(**document["settings"]),
            Timeline(
                **{
                    name: date.fromisoformat(value)
                    for name, value in document["timeline"].items()
                }
            ),
            *(value and date.fromisoformat(value) for value in date_strings),
            document["store_state"],
        )


class StoredTable(NamedTuple):
    """A table's schema and its file sizes in bytes, keyed by path relative to the store root."""

    schema: StructType
    files: Mapping[str, int]


class Snapshot(Mapping[str, DataFrame]):
    """Read-only mapping of table names to DataFrames for one committed build, unaffected by later commits."""

    def __init__(self, spark: SparkSession, root: str, number: int, manifest: dict):
        self._spark, self._root = spark, root
        self.number = number
        self.record = BuildRecord.from_document(manifest["record"])
        self.tables = {
            name: StoredTable(StructType.fromJson(schema), files)
            for name, (schema, files) in manifest["tables"].items()
        }

    @staticmethod
    def manifest(record: BuildRecord, tables: Mapping[str, StoredTable]) -> dict:
        """Build the manifest document for a snapshot."""
        serialized_tables = {
            name: (table.schema.jsonValue(), table.files)
            for name, table in sorted(tables.items())
        }
        return {"record": asdict(record), "tables": serialized_tables}

    @property
    def is_whole(self) -> bool:
        """Whether the snapshot contains all tables, has been tested, and so supports incremental updates."""
        return FILE_INDEX in self.tables

    def read(
        self, table: str, files: Iterable[str] | None = None, **options: object
    ) -> DataFrame:
        """Read a table, or a subset of its files. ``options`` are passed to the DataFrameReader."""
        schema, all_files = self.tables[table]
        if paths := [
            f"{self._root}/{path}" for path in (all_files if files is None else files)
        ]:
            return (
                self._spark.read.schema(schema)
                .options(**options)
                .parquet(*paths, recursiveFileLookup=True)
            )
        return create_empty_df(self._spark, schema)

    def files(self) -> dict[str, int]:
        """Return the size in bytes of every file in the snapshot, keyed by path."""
        return {
            path: size
            for table in self.tables.values()
            for path, size in table.files.items()
        }

    def __getitem__(self, table: str) -> DataFrame:
        return self.read(table)

    def __contains__(self, table: object) -> bool:
        return table in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)
