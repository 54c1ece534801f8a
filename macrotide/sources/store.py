"""Versioned tables with atomic replacement on any file system that Spark can write to.

Each write goes to a new version directory, ``<root>/<table>/v<number>-<token>``, which is committed
only once Spark has written its ``_SUCCESS`` marker. Readers use the highest committed version, so a
failed job leaves the previous version current, and a job may read the table that it replaces.
Warehouse tables are committed together as a *snapshot* whose manifest lists their files.
Tables read by external tools are then *published*: their directory is renamed to a fixed path.
Nothing is ever overwritten or deleted; expiring old versions is left to the storage retention policy.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import closing
from functools import cached_property, partial
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from macrotide.session import with_default_compression, run_concurrently, materialize
from macrotide.sources.buckets import BucketSpec
from macrotide.sources.snapshots import BuildRecord, Snapshot, StoredTable

# Directories for files that are visible only once a snapshot lists them, and for files staged for publishing.
SNAPSHOT_FILES, STAGED = "tables", "staged"

_SNAPSHOTS = "snapshots"
_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+(?:-buckets(\d+))?")

_log = logging.getLogger(__name__)


class TableNotBuiltError(LookupError):
    """Raised when the requested table has no committed version."""


class ConcurrentCommitError(RuntimeError):
    """Raised when another run has committed a snapshot since this run started."""


class Version(NamedTuple):
    """A committed version of a table."""

    number: int
    folder: str


class Partition(NamedTuple):
    """A partition directory of a committed version."""

    number: int
    value: str
    folder: str


class TableStore:
    """Reads and writes versioned tables under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def write(
        self,
        table: str,
        df: DataFrame,
        order: Sequence[str] = (),
        number: int | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as a new Parquet version, optionally sorted by ``order``, and return the stored rows.

        ``options`` are passed to the ``DataFrameWriter``.
        """
        if order:
            # Materialize first: a global sort samples its input, which would compute ``df`` twice.
            df = materialize(df, "unsorted").orderBy(*order)
        version = self.commit(
            table, df.write.format("parquet").options(**options or {}), number
        )
        return self.spark.read.schema(df.schema).parquet(version.folder)

    def write_if_changed(self, table: str, df: DataFrame) -> DataFrame:
        """Write a new version unless the schema and rows are unchanged, and return the stored rows."""
        if self.versions(table):
            existing_df = self.read(table)
            if (
                existing_df.dtypes == df.dtypes
                and existing_df.exceptAll(df).union(df.exceptAll(existing_df)).isEmpty()
            ):
                return existing_df
        return self.write(table, df)

    def write_bucketed(
        self, table: str, df: DataFrame, buckets: BucketSpec
    ) -> DataFrame:
        """Write and return a new bucketed version. Each partition of ``df`` must hold whole buckets."""
        version = self.commit(table, df.write.format("parquet"), buckets=buckets)
        return buckets.open(self.spark, self.address(version.folder), df.schema)

    def read_bucketed(self, table: str, buckets: BucketSpec) -> DataFrame:
        """Read a table with its stored bucket count, if any. The bucket keys must match those used to write it."""
        folder = self.current(table).folder
        df = self.read(table)
        count = _VERSION_FOLDER_PATTERN.fullmatch(folder.rpartition("/")[2])[2]
        return (
            buckets._replace(count=int(count)).open(
                self.spark, self.address(folder), df.schema
            )
            if count
            else df
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return the stored rows by table name."""
        stored_dfs = run_concurrently(
            self.spark,
            *(partial(self.write, table, df) for table, df in tables.items()),
        )
        return dict(zip(tables, stored_dfs, strict=True))

    def read(self, table: str, number: int | None = None) -> DataFrame:
        """Read a Parquet table at the given version, else from the current snapshot, else at its latest version."""
        if number is None and table in (snapshot := self.snapshot() or ()):
            return snapshot[table]
        folder = (
            self.current(table).folder
            if number is None
            else dict(self.versions(table))[number]
        )
        return self.spark.read.parquet(folder)

    def commit(
        self,
        table: str,
        writer: DataFrameWriter | Callable[[str], object],
        number: int | None = None,
        buckets: BucketSpec | None = None,
    ) -> Version:
        """Write a new version with a configured writer, using the next version number by default.

        ``writer`` may also be a callable that takes the output directory. The version is committed after it returns.
        """
        version = self._new_version(
            table, number, f"-buckets{buckets.count}" if buckets else ""
        )
        if callable(writer):
            writer(version.folder)
            self._file_system.create(
                self._path(f"{version.folder}/_SUCCESS"), False
            ).close()
        else:
            writer = with_default_compression(self.spark, writer).option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            if buckets:
                buckets.save(self.spark, writer, self.address(version.folder))
            else:
                writer.save(version.folder)
        _log.info("stored %s in %s", table, version.folder)
        return version

    def write_document(
        self, table: str, document: dict, number: int | None = None
    ) -> Version:
        """Write a JSON document as a new version, by default the next one. Dates are serialized as strings."""
        version = self._new_version(table, number)
        for file_name, content in (
            ("document.json", json.dumps(document, default=str)),
            ("_SUCCESS", ""),
        ):
            with closing(
                self._file_system.create(
                    self._path(f"{version.folder}/{file_name}"), False
                )
            ) as stream:
                stream.write(content.encode())
        return version

    def read_document(self, version: Version) -> dict:
        """Read a JSON document written by ``write_document``."""
        with closing(
            self._file_system.open(self._path(f"{version.folder}/document.json"))
        ) as stream:
            return json.loads(stream.readAllBytes())

    def commit_snapshot(
        self,
        base: Snapshot | None,
        record: BuildRecord,
        tables: Mapping[str, StoredTable],
    ) -> Snapshot:
        """Atomically commit fully written tables as the successor of ``base``, the snapshot the run started from.

        The conflict check is not a lock. Simultaneous commits get the same number, and all readers pick the same one.

        Raises:
            ConcurrentCommitError: If ``base`` is no longer current, so committing would undo another run's changes.
        """
        current = max(self.snapshot_numbers(), default=0)
        if current != (base.number if base else 0):
            raise ConcurrentCommitError(
                f"another run has committed snapshot {current} in {self.root}; start this one again"
            )
        return self.snapshot(
            self.write_document(
                _SNAPSHOTS, Snapshot.manifest(record, tables), current + 1
            ).number
        )

    def snapshot(self, number: int | None = None) -> Snapshot | None:
        """Return the snapshot with the given number, or by default the current one (``None`` if there is none)."""
        folders = dict(self.versions(_SNAPSHOTS))
        if number is None and not folders:
            return None
        number = max(folders) if number is None else number
        if number not in folders:
            raise TableNotBuiltError(f"snapshot {number} is not kept in {self.root}")
        return Snapshot(
            self.spark,
            self.root,
            number,
            self.read_document(Version(number, folders[number])),
        )

    def whole_snapshot(self, number: int | None = None) -> Snapshot:
        """Return the given or current snapshot, which must come from a full, tested warehouse build."""
        snapshot = self.snapshot(number)
        if not (snapshot and snapshot.is_whole):
            raise TableNotBuiltError(
                f"the whole warehouse has not been built in {self.root}"
            )
        return snapshot

    def snapshot_numbers(self) -> list[int]:
        """List the numbers of all retained snapshots, oldest first."""
        return [version.number for version in self.versions(_SNAPSHOTS)]

    def current(self, table: str) -> Version:
        """Return the latest committed version of a table."""
        versions = self.versions(table)
        if not versions:
            raise TableNotBuiltError(
                f"table {table!r} has not been built in {self.root}"
            )
        return versions[-1]

    def versions(self, table: str) -> list[Version]:
        """List the committed versions of a table, oldest first."""
        names = (
            marker.getPath().getParent().getName()
            for marker in self._glob(f"{self.root}/{table}/v*/_SUCCESS")
        )
        matches = filter(None, map(_VERSION_FOLDER_PATTERN.fullmatch, names))
        return sorted(
            Version(int(match[1]), f"{self.root}/{table}/{match[0]}")
            for match in matches
        )

    def partitions(
        self,
        table: str,
        values: Collection[str] | None = None,
        number: int | None = None,
    ) -> list[Partition]:
        """List committed partitions, oldest first, optionally filtered by partition value or version number."""
        if values is not None and not values:
            return []
        versions = {
            version.folder.rpartition("/")[2]: version
            for version in self.versions(table)
        }
        version_glob = "v*" if number is None else f"v{number:08d}-*"
        value_glob = "*" if values is None else "{" + ",".join(values) + "}"
        statuses = self._glob(f"{self.root}/{table}/{version_glob}/*={value_glob}")
        path_segments = (str(status.getPath()).split("/")[-2:] for status in statuses)
        return sorted(
            Partition(
                versions[version].number,
                name.partition("=")[2],
                f"{versions[version].folder}/{name}",
            )
            for version, name in path_segments
            if version in versions
        )

    def publish(self, table: str, writer: DataFrameWriter) -> None:
        """Write to a staging directory, then swap the result into ``<root>/<table>``.

        The previous files move to ``superseded/``. The swap takes two renames, and the path is missing between them.
        """
        version = self.commit(f"{STAGED}/{table}", writer)
        folder = f"{self.root}/{table}"
        if self._glob(folder):
            self._rename(folder, f"{self.root}/superseded/{table}/{uuid.uuid4().hex}")
        self._rename(version.folder, folder)

    def published(self, table: str) -> str | None:
        """Return a table's published directory, or ``None`` if unpublished. Completes an interrupted publish."""
        folder = f"{self.root}/{table}"
        if not self._glob(folder):
            if not (staged_versions := self.versions(f"{STAGED}/{table}")):
                return None
            self._rename(staged_versions[-1].folder, folder)
        return folder

    def publish_files(self, table: str, staged_sizes: Mapping[str, int]) -> list[str]:
        """Sync ``<root>/<table>`` to hold exactly the given staged files, some of which may already be published.

        All other files move to ``superseded/``. An interrupted call can be safely retried.

        Returns:
            The staged paths of files that are missing from both locations or have the wrong size.
        """
        source_by_target = {
            f"{table}/{path.rpartition('/')[2]}": path for path in staged_sizes
        }
        published_sizes = self.files_in(f"{self.root}/{table}")
        for path in published_sizes.keys() - source_by_target:
            self._rename(f"{self.root}/{path}", f"{self.root}/superseded/{path}")
        pending_moves = {
            source_by_target[path]: path
            for path in source_by_target.keys() - published_sizes
        }
        for source in self.still_there(
            {source: staged_sizes[source] for source in pending_moves}
        ):
            self._rename(
                f"{self.root}/{source}", f"{self.root}/{pending_moves[source]}"
            )
            published_sizes[pending_moves[source]] = staged_sizes[source]
        return [
            source
            for path, source in source_by_target.items()
            if published_sizes.get(path) != staged_sizes[source]
        ]

    def still_there(self, expected_sizes: Mapping[str, int]) -> list[str]:
        """Return the root-relative paths that exist with the expected size. Lists each directory only once."""
        actual_sizes = {}
        for folder in {path.rpartition("/")[0] for path in expected_sizes}:
            actual_sizes |= self.files_in(f"{self.root}/{folder}")
        return [
            path
            for path, size in expected_sizes.items()
            if actual_sizes.get(path) == size
        ]

    def files_in(self, folder: str) -> dict[str, int]:
        """Return the size in bytes of each data file in a store directory, keyed by root-relative path."""
        return self.matching(f"{folder}/part-*")

    def matching(self, pattern: str) -> dict[str, int]:
        """Return the size of each glob match, keyed by root-relative path. ``pattern`` must start with the root."""
        depth = pattern.removeprefix(self.root).count("/")
        sizes = {
            "/".join(str(status.getPath()).split("/")[-depth:]): status.getLen()
            for status in self._glob(pattern)
        }
        return dict(sorted(sizes.items()))

    def address(self, path: str) -> str:
        """Return the fully qualified path. The catalog would resolve a relative path against its own directory."""
        return str(self._file_system.makeQualified(self._path(path)))

    def mounted(self, path: str) -> str | None:
        """Return the local OS path, or ``None`` if the store is not on a locally mounted file system."""
        scheme, _, local_path = self.address(path).partition(":")
        return local_path if scheme == "file" else None

    def _new_version(
        self, table: str, number: int | None = None, suffix: str = ""
    ) -> Version:
        if number is None:
            number = (
                max((version.number for version in self.versions(table)), default=0) + 1
            )
        return Version(
            number, f"{self.root}/{table}/v{number:08d}-{uuid.uuid4().hex[:12]}{suffix}"
        )

    def _glob(self, pattern: str) -> list:
        """List matching file statuses through the Hadoop API, because Spark's readers hide marker files."""
        return list(self._file_system.globStatus(self._path(pattern)) or [])

    def _rename(self, source: str, target: str) -> None:
        fs = self._file_system
        if not (
            fs.mkdirs(self._path(target).getParent())
            and fs.rename(self._path(source), self._path(target))
        ):
            raise OSError(f"could not rename {source} to {target}")

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path(self.root).getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _path(self, path: str) -> JavaObject:
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)
