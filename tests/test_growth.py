"""Tests that shuffles stay small and task sizes stay bounded as tables grow. All values are synthetic."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from macrotide.jobs import update
from macrotide.jobs.holdings import Holdings
from macrotide.jobs.repacking import compact_snapshot
from macrotide.plans import curves
from macrotide.plans.layout import Layout
from macrotide.plans.warehouse import Warehouse
from macrotide.queries.registry import all_queries
from macrotide.sources.file_index import index_files
from macrotide.sources.snapshots import FILE_INDEX, StoredTable
from macrotide.sources.store import SNAPSHOT_FILES
from tests.inputs import RUN_DATE, SECOND_FETCH, make_series_entry, record
from tests.support import rows
from tests.test_repacking import BUILD_RECORD


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as a string."""
    return lambda df: df.explain() or capsys.readouterr().out


@pytest.fixture
def written(spark, monkeypatch) -> list[DataFrame]:
    """Record every DataFrame that is written during the test."""
    written_dfs, df_class = [], type(spark.range(0))
    monkeypatch.setattr(
        df_class,
        "write",
        property(
            lambda df, write=df_class.write.fget: written_dfs.append(df) or write(df)
        ),
    )
    return written_dfs


def test_snapshot_day_filter_prunes_rows_without_changing_curves(spark):
    series_ids = ", ".join(f"'{tenor.series_id}'" for tenor in curves.TENORS.values())
    date_expr = (
        "date_add(date '1966-01-01', int(id div 8 + id % 8 * 90)) as observation_date"
    )
    keys_df = spark.range(8000).selectExpr(
        "nullif(id % 8, 0) as economy_id",
        date_expr,
        f"explode(array({series_ids})) as series_id",
    )
    values_df = keys_df.selectExpr(
        "*",
        "double(nullif(abs(hash(economy_id, observation_date, series_id)) % 3, 0)) as value",
    )
    filtered_df = curves.filter_to_snapshot_days(values_df, 8)
    expected = rows(curves.build_curve_snapshots(curves.complete_days(values_df)))
    assert (
        len(expected) == 8 * 3 * 6
        and rows(curves.build_curve_snapshots(curves.complete_days(filtered_df)))
        == expected
    )
    assert filtered_df.count() < values_df.count() / 50


def test_derived_series_are_built_in_one_shuffle(frame, plan_of):
    data = [
        (1, series_id, date(2020, 1, day), float(day))
        for series_id in ("BOGMBASE", "WMTSECL1")
        for day in (1, 2)
    ]
    values_df = frame(
        "economy_id bigint, series_id string, observation_date date, value double", data
    )
    derived_df = Warehouse(
        {}, given={"observations": values_df}, layout=Layout(values_df)
    ).derived_series
    assert plan_of(derived_df).count("Exchange") == 1 and rows(derived_df, "value") == [
        (2,),
        (4,),
    ]


def test_fact_bucket_count_exceeds_shuffle_partitions_to_cap_bucket_size(
    inputs, store, monkeypatch
):
    monkeypatch.setattr(update, "_FACTS_PER_BUCKET", 1)
    monkeypatch.setattr(update, "_MOST_FACTS_PER_BUCKET", 2)
    tables = inputs(
        raw_observations=[record(f"S{n}", "2020-01-01", 1) for n in range(11)]
    )
    snapshot = update.update_warehouse(Holdings(tables, store), RUN_DATE)
    assert snapshot["observation_facts"].count() == 11
    assert all(
        "-buckets6/" in path for path in snapshot.tables["observation_facts"].files
    )


def test_partial_build_keeps_each_series_in_one_partition(
    inputs, store, plan_of, written
):
    tables = inputs(
        raw_observations=[
            record("A", "2020-01-01", 1),
            record("A", "2020-01-01", 2, SECOND_FETCH),
        ]
    )
    built_tables = update.build_tables(
        Holdings(tables, store), ["observations", "observation_facts"]
    )
    assert rows(built_tables["observation_facts"], "value") == [(2,)]
    assert not re.search(
        r"hashpartitioning\([^)]*observation_date", "".join(map(plan_of, written))
    )
    largest_file = max(
        built_tables["observations"].inputFiles(),
        key=lambda path: pq.read_metadata(path).num_rows,
    )
    assert (
        "DELTA_BINARY_PACKED"
        in pq.read_metadata(largest_file).row_group(0).column(2).encodings
    )


@pytest.mark.parametrize(("n_rows", "is_sorted_again"), [(300, True), (60_000, False)])
def test_compaction_sorts_only_tiny_files(
    spark, store, plan_of, written, n_rows, is_sorted_again
):
    def to_stored_table(name: str, df: DataFrame) -> StoredTable:
        return StoredTable(
            df.schema, store.files_in(store.current(f"{SNAPSHOT_FILES}/{name}").folder)
        )

    name = "all_observations"
    date_expr = "date_add(date '1990-01-01', int(id % 9000)) as observation_date"
    values_df = spark.range(n_rows, numPartitions=3).selectExpr(
        "id div 9000 as economy_id", date_expr, "xxhash64(id) as value"
    )
    scan_df = store.write(f"{SNAPSHOT_FILES}/{name}", values_df)
    index_df = store.write(
        f"{SNAPSHOT_FILES}/{FILE_INDEX}", index_files({name: scan_df}, SNAPSHOT_FILES)
    )
    store.commit_snapshot(
        None,
        BUILD_RECORD,
        {
            name: to_stored_table(name, scan_df),
            FILE_INDEX: to_stored_table(FILE_INDEX, index_df),
        },
    )
    written.clear()
    compacted_df = compact_snapshot(store)[name]
    assert ("Sort [" in plan_of(written[0])) == is_sorted_again and rows(
        compacted_df
    ) == rows(values_df)
    [file] = compacted_df.inputFiles()
    assert (
        "DELTA_BINARY_PACKED" in pq.read_metadata(file).row_group(0).column(1).encodings
    )


def test_file_index_reads_path_from_one_row_per_file(spark, tmp_path, plan_of):
    session = spark.newSession()
    table_dir = tmp_path / SNAPSHOT_FILES / "t"
    values_df = session.range(6000, numPartitions=1).selectExpr(
        "id div 2000 as economy_id", "xxhash64(id) as x"
    )
    writer = values_df.selectExpr(
        "*", "explode(array(0, 1)) as part"
    ).write.partitionBy("part")
    writer.option("parquet.block.size", 4096).parquet(str(table_dir))
    session.conf.set("spark.sql.files.maxPartitionBytes", 16384)
    scan_df = session.read.parquet(str(table_dir), recursiveFileLookup=True)
    index_df = index_files({"t": scan_df}, SNAPSHOT_FILES, ["t"])
    files = sorted(table_dir.glob("*/*.parquet"))
    assert scan_df.rdd.getNumPartitions() > len(files) == 2 and "row_index" in plan_of(
        index_df
    )
    expected = [
        (economy_id, str(file.relative_to(tmp_path)), file.stat().st_size, 2000)
        for economy_id in range(3)
        for file in files
    ]
    assert rows(index_df, "economy_id", "file", "n_bytes", "n_rows") == expected
    assert len(set(rows(index_df, "digest"))) == 3


@pytest.mark.parametrize(
    "name", ["fetch_change_rates", "revision_age_profile", "vintage_history"]
)
def test_fetch_comparison_partitions_scale_with_record_count(
    spark, inputs, plan_of, written, monkeypatch, name
):
    monkeypatch.setattr("macrotide.plans.vintages._RECORDS_PER_TASK", 1)
    tables = inputs(
        raw_observations=[record("A", f"2020-01-{day}", 1) for day in range(10, 22)]
    )
    plan = "".join(map(plan_of, [all_queries()[name](spark, tables.folder), *written]))
    assert re.search(
        r"Exchange hashpartitioning\(economy_id#\d+L, series_id#\d+, 12\)", plan
    )
