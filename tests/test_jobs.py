"""Tests for batch job outputs and idempotency. Keys and malformed documents are synthetic."""

import gzip
import hashlib
import json
from datetime import date
from pathlib import Path

import pytest
from macrotide.jobs import training
from macrotide.jobs.build import WarehouseBuild
from macrotide.jobs.landed import import_files, upsert_landed_files
from macrotide.plans.warehouse import QUARANTINE_TABLES, STAGING_TABLES, Warehouse
from macrotide.settings import RunOptions
from macrotide.sources.inputs import ParquetInputs
from macrotide.sources.raw_folder import RawFolder, add_path_columns
from macrotide.sources.store import TableStore
from tests.inputs import (
    FIRST_FETCH,
    RUN_DATE,
    SECOND_FETCH,
    make_series_entry,
    make_landed_file,
    make_payload,
    record,
    make_response,
)
from tests.support import month, rows

RUN_OPTIONS = RunOptions(RUN_DATE)
RECENT = make_payload({"2026-06-01": 2})
WHOLE = make_payload({"1990-01-01": 1, "2026-06-01": 3})


def read_csv_lines(store: TableStore, table: str) -> list[str]:
    """Return the lines of a CSV table's part files in order, excluding headers."""
    files = sorted(Path(store.root, table).glob("part-*"))
    return [line for path in files for line in path.read_text().splitlines()[1:]]


def read_batch_files(store: TableStore, series_id: str) -> dict[str, str]:
    return dict(
        rows(
            add_path_columns(RawFolder(store).batch(1, series_id, RUN_DATE)),
            "file_name",
            "file_text",
        )
    )


@pytest.fixture
def provider(inputs):
    return inputs(
        series_entries=[
            make_series_entry("series", 0, "A"),
            make_series_entry("series", 1, "B", "weekly"),
        ],
        provider_responses=[
            make_response(1, "A", RECENT),
            make_response(2, "A", WHOLE, since=None),
            make_response(
                3, "B", None, http_status=401, error_text="refused made-up.key+1"
            ),
        ],
        raw_observations=[
            record("A", "2026-06-01", 2),
            record("A", "2026-05-01", 2, RUN_DATE),
        ],
    )


def test_staging_quarantines_malformed_input(inputs, store):
    tables = inputs(
        raw_observations=[
            record("A", "2020-01-01", 1),
            record("A", "soon", 2),
            record("A", None, 3),
        ],
        series_metadata=[
            {
                "economy_id": 1,
                "series_id": "A",
                "ingested_at": RUN_DATE,
                "payload": '{"seriess": [',
            }
        ],
        landed_files=[
            make_landed_file("A", RUN_DATE, make_payload({"2020-01-01": 1, "soon": 2})),
            make_landed_file("A", RUN_DATE, "stray", "notes.txt"),
            make_landed_file("B", RUN_DATE, RECENT[:-1]),
            make_landed_file("C", "latest", RECENT),
            make_landed_file("D", RUN_DATE, "{}"),
        ],
    )
    WarehouseBuild(tables, store, tables=(*STAGING_TABLES, *QUARANTINE_TABLES)).run()
    assert store.read("stage_observations").count() == 1
    assert rows(store.read("quarantined_records"), "obs_date", "obs_value") == [
        (None, "3"),
        ("soon", "2"),
    ]
    assert store.read("stage_metadata").isEmpty()
    assert rows(store.read("quarantined_metadata"), "payload") == [('{"seriess": [',)]
    assert import_files(tables["landed_files"], store).count() == 1
    assert rows(store.read("quarantined_responses"), "reason", "content") == [
        ("bad_folder", RECENT),
        ("broken_document", RECENT[:-1]),
        ("unreadable_date", '{"date":"soon","value":"2"}'),
    ]


def test_failed_table_is_not_retried_and_independent_tables_still_build(
    inputs, store, monkeypatch
):
    attempts, original_write = [], store.write

    def failing_write(table, *args):
        attempts.append(table)
        if table == "stage_observations":
            raise OSError("disk full")
        return original_write(table, *args)

    monkeypatch.setattr(store, "write", failing_write)
    with pytest.raises(OSError, match="disk full"):
        WarehouseBuild(
            inputs(),
            store,
            tables=[
                "stage_observations",
                "derived_series",
                "yield_curve",
                "stage_prices",
            ],
        ).run()
    assert sorted(attempts) == ["stage_observations", "stage_prices"]
    assert store.read("stage_prices").isEmpty()


def test_upserting_same_files_twice_leaves_values_unchanged(frame, inputs, store):
    schema = """
        economy_id bigint, provider string, series_id string, observation_date date, value double, ingested_at date"""
    current_df = frame(
        schema, [(1, "statistics", "A", month(n), 1.0, SECOND_FETCH) for n in range(2)]
    )
    files = [
        make_landed_file("A", FIRST_FETCH, make_payload({month(0): 7, month(2): 7})),
        make_landed_file("A", RUN_DATE, make_payload({month(1): "."})),
    ]
    for expected_changes in (
        ["kept", "revised", "inserted"],
        ["kept", "confirmed", "confirmed"],
    ):
        current_df = upsert_landed_files(
            current_df, inputs(landed_files=files)["landed_files"], store
        )
        assert rows(
            current_df, "observation_date", "value", "ingested_at", "change"
        ) == [
            (month(0), 1, SECOND_FETCH, expected_changes[0]),
            (month(1), None, RUN_DATE, expected_changes[1]),
            (month(2), 7, FIRST_FETCH, expected_changes[2]),
        ]


def test_training_saves_models_and_clusters_are_independent_of_partitioning(
    spark, data_dirs, store
):
    regime_df = store.write(
        "regime", Warehouse(ParquetInputs(spark, data_dirs["sample"])).regime
    )
    clustered_dfs = [
        training.train_macro_states(regime_df.repartition(n_partitions), store)
        for n_partitions in (1, 5)
    ]
    first, second = (rows(df, "economy_id", "month", "cluster") for df in clustered_dfs)
    assert first == second
    assert store.read("models/macro_states").count() == 16
    training.train_recession_model(regime_df, store)
    assert store.read("models/recession").count() == 6
    assert rows(store.read("reports/recession_log_loss"), "split") == [
        ("test",),
        ("train",),
    ]
