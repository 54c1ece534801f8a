"""Tests for incremental updates of marts, snapshots and the export. Values and malformed documents are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest
from macrotide.jobs.holdings import Holdings
from macrotide.jobs.update import read_test_failures, update_warehouse
from macrotide.operators.versions import classify_changes, unmatched_rows
from macrotide.plans.warehouse import TABLE_SOURCES, create_warehouse
from macrotide.queries import signals, studies
from macrotide.settings import SignalSettings, Timeline
from macrotide.sources.snapshots import FILE_INDEX, Snapshot
from macrotide.sources.store import TableStore
from macrotide.vocabulary import CYCLES
from tests.inputs import (
    RUN_DATE,
    make_price_bar,
    make_series_entry,
    make_landed_file,
    make_payload,
    record,
)
from tests.support import get_file_mtimes, rows

APRIL, MAY, JUNE = (date(2026, month, 1) for month in (4, 5, 6))
RECENT_TIMELINE = Timeline(panel_start=APRIL, display_start=APRIL, history_start=APRIL)
STANCE_ENTRIES = [
    {"list_name": "stances", "entry_key": key, "entry_json": "{}"}
    for key in CYCLES["stance"]
]
ECONOMY_IDS = range(1, 9)
WAREHOUSE_TABLES = {
    "series_entries": [
        make_series_entry("series", 0, "DFF", economy_id=economy_id)
        for economy_id in ECONOMY_IDS
    ],
    "raw_observations": [
        record("DFF", MAY, 1, economy_id=economy_id) for economy_id in ECONOMY_IDS
    ],
    "price_bars": [
        make_price_bar(MAY, 100.0, economy_id=economy_id) for economy_id in ECONOMY_IDS
    ],
    "rule_entries": STANCE_ENTRIES,
}


def make_arriving_file(
    day: int, economy_id: int, text: str, *args: str, series: str = "DFF", **kwargs
) -> dict:
    arrival_time = datetime(2026, 6, day)
    return make_landed_file(
        series,
        arrival_time.date(),
        text,
        *args,
        economy_id=economy_id,
        modified_at=arrival_time,
        **kwargs
    )


def get_files_excluding_economies(snapshot: Snapshot, *economy_ids: int) -> set[str]:
    entries = rows(snapshot[FILE_INDEX], "file", "economy_id")
    return {file for file, _ in entries} - {
        file for file, economy_id in entries if economy_id in economy_ids
    }


def assert_matches_full_rebuild(tables, store: TableStore) -> None:
    holdings = Holdings(tables, store)
    build_record = holdings.snapshot.record
    rebuilt = create_warehouse(
        holdings.tables(),
        holdings.files(),
        build_record.settings,
        build_record.timeline,
        earlier={},
    )
    for name in TABLE_SOURCES:
        assert rows(holdings.snapshot[name]) == rows(rebuilt.table(name)), name


def stop(*_, **__):
    raise InterruptedError


def test_price_update_skips_statistics_and_later_input_changes_are_detected(
    inputs, store, small_files
):
    forecast = record("FORECAST", "2026-07-03", 5, economy_id=3)
    initial_data = WAREHOUSE_TABLES | {
        "raw_observations": [*WAREHOUSE_TABLES["raw_observations"], forecast]
    }
    initial_snapshot = update_warehouse(
        Holdings(inputs(**initial_data), store), RUN_DATE, timeline=RECENT_TIMELINE
    )
    assert rows(read_test_failures(initial_snapshot), "economy_id", "test_name") == [
        (3, "facts_known_series"),
        (3, "no_future"),
    ]

    price_file = make_arriving_file(
        10,
        1,
        make_payload({JUNE: 90, "never": 1}),
        series="GSPC",
        prefix="equities/symbol",
    )
    tables = inputs(**initial_data, landed_files=[price_file])
    Path(tables.path("raw_observations")).write_bytes(b"deliberately corrupted")
    price_snapshot = update_warehouse(
        Holdings.with_all_landed(tables, store), date(2026, 7, 3), reuse_view=True
    )
    assert all(
        price_snapshot.tables[name] == initial_snapshot.tables[name]
        for name in ("stage_observations", "observation_facts")
    )
    assert rows(price_snapshot["regime"].filter("spx = 90"), "economy_id", "month") == [
        (1, JUNE)
    ]
    assert rows(read_test_failures(price_snapshot), "test_name") == [
        ("facts_known_series",)
    ]

    edited_tables = inputs(
        series_entries=[
            *initial_data["series_entries"][:-1],
            make_series_entry("series", 1, "FORECAST", economy_id=3),
        ],
        raw_observations=[
            *initial_data["raw_observations"][1:-2],
            forecast,
            record("DFF", MAY, 7),
        ],
        price_bars=initial_data["price_bars"][:-1],
        rule_entries=STANCE_ENTRIES,
    )
    latest_snapshot = update_warehouse(Holdings(edited_tables, store), RUN_DATE)
    assert rows(read_test_failures(latest_snapshot), "economy_id", "test_name") == [
        (3, "no_future")
    ]
    assert_matches_full_rebuild(edited_tables, store)


def test_change_detection_counts_duplicates_ignores_float_noise_and_is_null_safe(frame):
    old = [
        (1, 1.0, "a"),
        (2, 1.0, None),
        (3, 1.0, "a"),
        (4, 1.0, "a"),
        (5, 1.0, "a"),
        (5, 2.0, "b"),
        (7, None, None),
    ]
    new = [
        (1, 1 + 1e-9, "a"),
        (2, 1.0, ""),
        *[(3, 1.0, "a")] * 2,
        (5, 2.0, "a"),
        (5, 1.0, "b"),
        (6, 0.0, "a"),
        old[-1],
    ]
    before_df, after_df = (
        frame("key int, x double, label string", data) for data in (old, new)
    )
    assert rows(
        classify_changes(unmatched_rows(before_df, after_df, [], ["key"]), ["row_key"])
    ) == [
        ("2", "updated", "label"),
        ("3", "updated", "key,label,x"),
        ("4", "deleted", None),
        ("5", "updated", ""),
        ("6", "inserted", None),
    ]


def test_dashboards_and_studies_reuse_stored_mart_and_its_settings(
    spark, data_dirs, store
):
    sensitive_settings = SignalSettings(vulnerability_min=1, breakdown_min=1)
    source_dir = data_dirs["awkward"]
    signals.regime(spark, source_dir, sensitive_settings, store.root)
    mart = store.snapshot().tables["regime"]
    gauges = rows(signals.stance_gauges(spark, source_dir, store.root))
    assert store.snapshot().tables["regime"] == mart and gauges != rows(
        signals.stance_gauges(spark, source_dir)
    )

    mtimes_before = get_file_mtimes(store)
    empty_dir = data_dirs["empty"]
    assert rows(signals.stance_gauges(spark, empty_dir, store.root)) == gauges
    stances = rows(signals.stance_walk(spark, source_dir, sensitive_settings))
    assert rows(signals.stance_walk(spark, empty_dir, store=store.root)) == stances
    latest_stances = {economy_id: stance for economy_id, _, _, stance in stances}
    assert (
        dict(
            rows(
                signals.current_reading(spark, empty_dir, store.root),
                "economy_id",
                "stance",
            )
        )
        == latest_stances
    )
    assert (
        not studies.state_runs(spark, empty_dir, store.root).isEmpty()
        and get_file_mtimes(store) == mtimes_before
    )
