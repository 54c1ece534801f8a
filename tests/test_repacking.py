"""Tests for store maintenance: incremental updates, compaction, expiry and concurrent runs. Values are synthetic."""

import shutil
from pathlib import Path

import pytest
from macrotide.jobs.repacking import CorruptSnapshotError, compact_snapshot
from macrotide.jobs.update import update_warehouse
from macrotide.plans.warehouse import SERIES_BY_TABLE, Warehouse
from macrotide.session import materialize
from macrotide.settings import SignalSettings
from macrotide.sources.file_index import index_files
from macrotide.sources.inputs import InputOverlay, ParquetInputs
from macrotide.sources.snapshots import FILE_INDEX, BuildRecord, Snapshot, StoredTable
from macrotide.sources.store import SNAPSHOT_FILES
from tests.inputs import RUN_DATE, record
from tests.support import assert_same_rows, connect_duckdb, rows
from tests.test_maintenance import RECENT_TIMELINE

BUILD_RECORD = BuildRecord(SignalSettings(), RECENT_TIMELINE, RUN_DATE, None, None, "")


@pytest.fixture
def scattered(spark, store) -> Snapshot:
    """Commit a snapshot of one mart with one large and twelve small files. Economy 0 has a third of each file's rows."""

    def write_table(name: str, *dfs) -> StoredTable:
        folders = [
            store.commit(f"{SNAPSHOT_FILES}/{name}", df.write.format("parquet")).folder
            for df in dfs
        ]
        return StoredTable(
            dfs[0].schema,
            {
                path: n
                for folder in folders
                for path, n in store.files_in(folder).items()
            },
        )

    column_exprs = ("if(id % 3 = 0, 0, id div 500) as economy_id", "xxhash64(id) as x")
    range_dfs = (
        spark.range(6000, numPartitions=12),
        spark.range(6000, 12_000, numPartitions=1),
    )
    mart = write_table("regime", *(df.selectExpr(*column_exprs) for df in range_dfs))
    mart_df = spark.read.parquet(*(f"{store.root}/{path}" for path in mart.files))
    index = write_table(
        FILE_INDEX, index_files({"regime": mart_df}, SNAPSHOT_FILES, ["regime"])
    )
    return store.commit_snapshot(
        None, BUILD_RECORD, {"regime": mart, FILE_INDEX: index}
    )


def test_compaction_rejects_corrupt_snapshot(store, scattered):
    # Simulate corruption by overwriting one file and its checksum with another that has the same row count.
    source, target = (
        Path(store.root, path) for path in sorted(scattered.tables["regime"].files)[:2]
    )
    for name_template in ("{}", ".{}.crc"):
        shutil.copy(
            source.with_name(name_template.format(source.name)),
            target.with_name(name_template.format(target.name)),
        )
    with pytest.raises(CorruptSnapshotError, match="regime of snapshot 1"):
        compact_snapshot(store)
    assert store.snapshot_numbers() == [1]


@pytest.mark.parametrize("table", ["derived_series", "yield_curve", "monthly_panel"])
def test_table_depends_only_on_declared_series(spark, data_dirs, table):
    def filter_declared_series(_, records_df):
        return materialize(
            records_df.filter(records_df.series_id.isin(*SERIES_BY_TABLE[table])),
            "listed",
        )

    all_inputs = ParquetInputs(spark, data_dirs["awkward"])
    expected = rows(Warehouse(all_inputs).table(table))
    assert expected
    assert_same_rows(
        rows(
            Warehouse(
                InputOverlay(all_inputs, ["raw_observations"], filter_declared_series)
            ).table(table)
        ),
        expected,
    )
