"""Compact the small files produced by incremental updates into a new snapshot with identical rows.

Every update splits the files it touches and adds a change log file, so without compaction manifests and listings grow
with the number of deliveries. Whole files are coalesced without a shuffle, so a skewed economy is never concentrated
in one task. Mart digests are unchanged, so the export has nothing to rewrite.
"""

import math
from functools import partial

from pyspark.sql import DataFrame

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.jobs.build import TABLE_SORT_KEYS, encodings, compute_table_sizes
from macrotide.jobs.update import (
    CHANGE_LOG_TABLE,
    INDEXED_TABLES,
    get_file_sort_columns,
)
from macrotide.plans.warehouse import MARTS, TABLES
from macrotide.session import run_concurrently, create_local_df
from macrotide.sources.file_index import TABLE_ECONOMY_KEY, index_files, exclude_files
from macrotide.sources.snapshots import FILE_INDEX, Snapshot, StoredTable
from macrotide.sources.store import SNAPSHOT_FILES, TableStore

TARGET_FILE_BYTES = 32 << 20
# Files of about this size or larger fill their own Parquet pages, so page skipping stays effective after compaction.
# Re-sorting them would only cause spills, as a compacted file holds over ten million observations.
_SORTED_RUN_BYTES = 64 << 10


class CorruptSnapshotError(RuntimeError):
    """Raised when a snapshot's data files no longer match its file index."""


def compact_snapshot(
    store: TableStore, target_bytes: int = TARGET_FILE_BYTES
) -> Snapshot:
    """Compact each table's files that are under half the target size, and return the resulting current snapshot.

    Nothing is written unless a table has at least two such files. An interrupted run leaves the current snapshot
    unchanged.

    Args:
        target_bytes: Approximate size of a compacted file. An update copies the unaffected economies out of each file
            it replaces, so larger files make reads cheaper but small updates more expensive.

    Raises:
        CorruptSnapshotError: If the compacted files do not match the previous index. Nothing is committed.
    """
    if target_bytes < 1:
        raise ValueError("the target size must be positive")
    base_snapshot = store.whole_snapshot()
    small_files = {
        name: {
            path: size for path, size in table.files.items() if 2 * size < target_bytes
        }
        for name, table in base_snapshot.tables.items()
        if name in (*INDEXED_TABLES, CHANGE_LOG_TABLE)
    }
    if not (
        tables_to_compact := [
            name for name, files in small_files.items() if len(files) > 1
        ]
    ):
        return base_snapshot

    def write_files(name: str, df: DataFrame) -> dict[str, int]:
        writer = df.write.format("parquet").options(**encodings(df.columns))
        version = store.commit(
            f"{SNAPSHOT_FILES}/{name}", writer, base_snapshot.number + 1
        )
        return store.files_in(version.folder)

    def compact_table(name: str) -> dict[str, int]:
        n_bytes = sum(small_files[name].values())
        df = base_snapshot.read(name, small_files[name]).coalesce(
            math.ceil(n_bytes / target_bytes)
        )
        if (
            name in TABLE_SORT_KEYS
            or n_bytes < len(small_files[name]) * _SORTED_RUN_BYTES
        ):
            df = df.sortWithinPartitions(
                *TABLE_SORT_KEYS.get(name, get_file_sort_columns(df))
            )
        return write_files(name, df)

    compacted_files = dict(
        zip(
            tables_to_compact,
            run_concurrently(
                store.spark,
                *(partial(compact_table, name) for name in tables_to_compact),
            ),
            strict=True,
        )
    )
    tables = dict(base_snapshot.tables)
    for name, files in compacted_files.items():
        retained_files = {
            path: size
            for path, size in tables[name].files.items()
            if path not in small_files[name]
        }
        tables[name] = tables[name]._replace(files=retained_files | files)
    if dfs_to_index := {
        name: base_snapshot.read(name, files)
        for name, files in compacted_files.items()
        if name in INDEXED_TABLES
    }:
        retained_index_df = exclude_files(
            base_snapshot[FILE_INDEX],
            [path for name in dfs_to_index for path in small_files[name]],
        )
        index_df = index_files(dfs_to_index, SNAPSHOT_FILES, MARTS).unionByName(
            retained_index_df
        )
        tables[FILE_INDEX] = StoredTable(
            index_df.schema, write_files(FILE_INDEX, index_df)
        )
        _verify_rows_unchanged(
            base_snapshot, base_snapshot.read(FILE_INDEX, tables[FILE_INDEX].files)
        )
    return store.commit_snapshot(base_snapshot, base_snapshot.record, tables)


def summarize_compaction(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return each table's row and economy counts after compaction, and its file count and bytes before and after."""

    def get_file_stats(snapshot: Snapshot, name: str) -> tuple[int, int]:
        sizes = snapshot.tables[name].files.values()
        return len(sizes), sum(sizes)

    counts_df = compute_table_sizes(after)
    file_stats = [
        (name, *get_file_stats(before, name), *get_file_stats(after, name))
        for name in TABLES
    ]
    schema = "table_name string, files_before bigint, bytes_before bigint, files_after bigint, bytes_after bigint"
    return counts_df.join(
        create_local_df(counts_df.sparkSession, file_stats, schema), "table_name"
    )


def _verify_rows_unchanged(base_snapshot: Snapshot, index_df: DataFrame) -> None:
    """Raise if row counts or digests changed, since reindexing corrupt files would hide the damage from audits."""
    signed_df = derive_columns(
        base_snapshot[FILE_INDEX], n_rows="-n_rows", digest="-digest"
    ).unionByName(index_df)
    diff_df = signed_df.groupBy(*TABLE_ECONOMY_KEY).agg(
        *alias_columns(differs="sum(n_rows) <> 0 or sum(digest) <> 0")
    )
    if mismatch := diff_df.filter("differs").first():
        location = f"economy {mismatch.economy_id} in {mismatch.table_name} of snapshot {base_snapshot.number}"
        raise CorruptSnapshotError(
            f"the rows of {location} are not as they were written; build from scratch"
        )
