"""Tests for stored tables, CSV files and the raw folder."""

import csv
import gzip
import json
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from macrotide.plans.documents import extract_manifests, extract_response_records
from macrotide.session import new_scratch_path
from macrotide.sources.raw_folder import RawFolder, scan_tree
from macrotide.sources.store import TableNotBuiltError
from tests.inputs import FIRST_FETCH, RUN_DATE, make_landed_file, make_payload
from tests.support import rows


def test_table_can_be_overwritten_from_itself(frame, store):
    original_df = store.write("numbers", frame("x int", [(1,), (2,)]))
    store.write("numbers", original_df.selectExpr("x * 10 as x"))
    assert rows(store.read("numbers")) == [(10,), (20,)]


def test_failed_write_preserves_previous_version(spark, frame, store):
    store.write("numbers", frame("x bigint", [(1,)]))
    with pytest.raises(Exception, match="stopped"):
        store.write(
            "numbers",
            spark.range(4, numPartitions=4).selectExpr(
                "if(id = 3, raise_error('stopped'), id) as x"
            ),
        )
    Path(store.root, "numbers", "v00000009-abc").mkdir()
    assert rows(store.read("numbers")) == [(1,)]


def test_ordered_write_sorts_globally_across_files(spark, store):
    store.write("numbers", spark.range(1000).repartition(5), order=["id"])
    files = sorted(Path(store.current("numbers").folder).glob("part-*"))
    assert [
        number for path in files for number in pq.read_table(path)["id"].to_pylist()
    ] == list(range(1000))


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(TableNotBuiltError, match="'regime' has not been built"):
        store.read("regime")


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    scratch_path = new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "a"
    )
    assert scratch_path.startswith("hdfs:///shared/macrotide/a-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "a")


def test_extract_manifests_skips_empty_ids_and_ids_with_slashes(inputs):
    files = [
        make_landed_file(series_id, RUN_DATE, "{}", "manifest.json")
        for series_id in ("", "A/B", "C")
    ]
    assert rows(
        extract_manifests(inputs(landed_files=files)["landed_files"]), "series_id"
    ) == [("C",)]


def test_landing_fully_overwrites_only_matching_batches(inputs, store):
    def land_files(*files: dict) -> None:
        RawFolder(store).land(inputs(landed_files=list(files))["landed_files"])

    assert RawFolder(store).files().isEmpty()
    land_files(
        make_landed_file("001", FIRST_FETCH, "early"),
        make_landed_file("001", RUN_DATE, "old"),
        make_landed_file("001", RUN_DATE, "old", "manifest.json"),
    )
    land_files(
        make_landed_file("001", RUN_DATE, 'new\n"é"'),
        make_landed_file("001", RUN_DATE, "abroad", economy_id=2),
    )
    assert rows(RawFolder(store).files(), "file_text") == [
        ("abroad",),
        ("early",),
        ('new\n"é"',),
    ]
    assert rows(RawFolder(store).batch(1, "001", RUN_DATE), "file_text") == [
        ('new\n"é"',)
    ]

    [pack_path] = Path(store.root).glob("raw/*/ingested_month=2026-01-01/*.json.gz")
    assert (
        json.loads(gzip.decompress(pack_path.read_bytes())).items()
        >= {
            "series_id": "001",
            "file_text": "early",
        }.items()
    )


def test_large_document_is_not_truncated(inputs, store):
    files_df = inputs(landed_files=[make_landed_file("A", RUN_DATE, "x" * 21_000_000)])[
        "landed_files"
    ]
    assert rows(RawFolder(store).land(files_df).selectExpr("length(file_text)")) == [
        (21_000_000,)
    ]


def test_scan_tree_reads_one_file_per_document_layout(spark, tmp_path):
    for series_dir in ("bureau/series_id=007", "exchange/symbol=A+B C"):
        batch_dir = tmp_path / series_dir / "ingested_at=2026-07-02"
        batch_dir.mkdir(parents=True)
        (batch_dir / "response.json.gz").write_bytes(
            gzip.compress(make_payload({"2026-01-01": 1.5}).encode())
        )
        (batch_dir / "manifest.json").write_text(
            json.dumps({"n_observations": 1}, indent=2)
        )
    files_df = scan_tree(spark, tmp_path, economy_id=3)
    expected_batches = [
        (3, "equities", "A+B C", RUN_DATE),
        (3, "statistics", "007", RUN_DATE),
    ]
    key_columns = ("economy_id", "provider", "series_id", "ingested_at")
    assert rows(extract_response_records(files_df), *key_columns, "value") == [
        (*batch, 1.5) for batch in expected_batches
    ]
    assert rows(extract_manifests(files_df), *key_columns, "n_observations") == [
        (*batch, 1) for batch in expected_batches
    ]
