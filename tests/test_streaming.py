"""Tests for streaming jobs under late-arriving data, failures and replays. Malformed documents are synthetic."""

import shutil
import uuid
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from macrotide.sources.inputs import ParquetInputs
from macrotide.sources.store import TableStore
from macrotide.streaming.landings import BatchCompletenessJob, LandedObservationsJob
from macrotide.streaming.observations import (
    CurrentObservationsJob,
    MonthlyMeansJob,
    RegimeRefreshJob,
    RevisionLogJob,
)
from macrotide.streaming.requests import FetchHealthJob
from macrotide.streaming.sources import read_table_stream, replay_table_stream
from macrotide.streaming.tables import (
    DEFAULT_PARTITIONING,
    IncrementalTable,
    make_dedup_merge,
)
from tests.inputs import (
    FIRST_FETCH,
    RUN_DATE,
    RUN_TIMESTAMP,
    SECOND_FETCH,
    THIRD_FETCH,
    make_price_bar,
    make_landed_file,
    make_payload,
    record,
    make_response,
)
from tests.support import month, rows


@pytest.fixture(autouse=True)
def frequent_snapshots(monkeypatch):
    monkeypatch.setattr("macrotide.streaming.tables.CHANGES_PER_SNAPSHOT", 2)


@pytest.fixture(params=[1000, -1], ids=["few keys", "too many keys to broadcast"])
def either_selection(request, monkeypatch):
    monkeypatch.setattr(
        "macrotide.operators.selection.MAX_BROADCAST_ROWS", request.param
    )


@pytest.fixture
def arrive(spark, inputs, tmp_path):
    """Return a function that appends rows to a source table as a new file and returns that table's stream."""

    def append_and_stream(table: str, *new_rows: dict):
        source_dir = tmp_path / f"{table}.parquet"
        source_dir.mkdir(exist_ok=True)
        if new_rows:
            shutil.copy(
                inputs(**{table: list(new_rows)}).path(table),
                source_dir / f"{uuid.uuid4().hex}.parquet",
            )
        return read_table_stream(
            ParquetInputs(spark, tmp_path), table, files_per_increment=1
        )

    return append_and_stream


def test_single_file_cannot_be_streamed_but_replays_in_multiple_micro_batches(
    inputs, store
):
    tables = inputs(
        provider_responses=[
            make_response(response_id, "A", None) for response_id in range(6)
        ]
    )
    with pytest.raises(ValueError, match="needs a directory"):
        read_table_stream(tables, "provider_responses")
    job = FetchHealthJob(store)
    assert rows(
        job.catch_up(replay_table_stream(tables, "provider_responses")), "n_requests"
    ) == [(6,)]
    assert len(job.store.versions("windows/changes")) == 3


def test_upserts_are_idempotent_across_replays_and_compaction(frame, store):
    table = IncrementalTable(
        store, "pairs", "key int, x int", make_dedup_merge(["key"]), partition="0"
    )
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        table.upsert(batch_id, frame("key int, x int", [(batch_id % 3, batch_id)]))
    assert rows(table.read()) == [(0, 3), (1, 4), (2, 2)]
    assert [version.number for version in store.versions("pairs/snapshots")] == [1, 3]


@pytest.mark.parametrize("job", [MonthlyMeansJob, RevisionLogJob])
def test_small_micro_batch_reads_and_compacts_only_affected_partitions(
    arrive, store, job
):
    history = [
        record("A", day, 1, economy_id=economy)
        for day in ("1990-01-01", "2026-01-01")
        for economy in range(9)
    ]
    job(store).catch_up(arrive("raw_observations", *history))
    [(bucket,)] = store.spark.sql(
        f"select {DEFAULT_PARTITIONING.by_economy()} from values (1L) t (economy_id)"
    ).collect()
    unaffected_files = [
        path
        for path in Path(store.root).rglob("*.parquet")
        if path.parent.name != f"part={bucket}-2025"
    ]
    for path in unaffected_files:
        path.write_bytes(b"deliberately corrupted")

    job(store).catch_up(
        arrive("raw_observations", record("A", "2026-01-01", 2, SECOND_FETCH))
    )
    assert len(unaffected_files) > 3
    assert {path.name for path in Path(store.root).glob("**/snapshots/*/part=*")} == {
        f"part={bucket}-2025"
    }


def test_state_store_defaults_to_rocksdb_unless_configured(spark, tmp_path):
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    custom_session = spark.newSession()
    default_session = spark.newSession()
    custom_session.conf.set(conf_key, "my.Provider")
    for session in (custom_session, default_session):
        FetchHealthJob(TableStore(session, tmp_path))
    assert custom_session.conf.get(
        conf_key
    ) == "my.Provider" and "RocksDB" in default_session.conf.get(conf_key)


def test_late_arriving_batch_does_not_overwrite_newer_values(arrive, store):
    newer_records = [record("A", month(0), ".", THIRD_FETCH), record("A", "never", 1)]
    CurrentObservationsJob(store).catch_up(arrive("raw_observations", *newer_records))
    current_df = CurrentObservationsJob(store).catch_up(
        arrive("raw_observations", record("A", month(0), 1), record("A", month(1), 2))
    )
    assert rows(current_df, "observation_date", "value", "ingested_at") == [
        (month(0), None, THIRD_FETCH),
        (month(1), 2, FIRST_FETCH),
    ]
    assert rows(CurrentObservationsJob(store).quarantine.read(), "obs_date") == [
        ("never",)
    ]


def test_revision_updates_monthly_mean_and_drops_empty_months(
    arrive, store, either_selection
):
    def run_monthly_means(*records: dict) -> list[tuple]:
        return rows(
            MonthlyMeansJob(store).catch_up(arrive("raw_observations", *records)),
            "month",
            "n_values",
            "mean_value",
        )

    initial_records = [
        record("A", "2020-01-05", 1),
        record("A", "2020-01-20", 3),
        record("A", "2020-02-01", 9),
    ]
    assert run_monthly_means(*initial_records) == [(month(0), 2, 2), (month(1), 1, 9)]
    revised_records = [
        record("A", "2020-01-20", 5, SECOND_FETCH),
        record("A", "2020-02-01", ".", SECOND_FETCH),
    ]
    assert run_monthly_means(*revised_records) == [(month(0), 2, 3)]


def test_late_arriving_batch_updates_logged_revision(arrive, store, either_selection):
    def run_revision_log(*records: dict) -> list[tuple]:
        return rows(
            RevisionLogJob(store).catch_up(arrive("raw_observations", *records)),
            "revised_at",
            "old_value",
            "new_value",
        )

    assert run_revision_log(
        record("A", month(0), 1), record("A", month(0), 2, THIRD_FETCH)
    ) == [(THIRD_FETCH, 1, 2)]
    assert run_revision_log(record("A", month(0), 2, SECOND_FETCH)) == [
        (SECOND_FETCH, 1, 2)
    ]
    assert run_revision_log(record("A", month(0), 2)) == []


@pytest.mark.parametrize("stops_after", ["fetched", "log"])
def test_job_recovers_from_mid_batch_failure_with_same_result(
    arrive, store, monkeypatch, stops_after
):
    original_upsert = IncrementalTable.upsert

    def upsert_then_fail(table, batch_id, updates_df):
        result = original_upsert(table, batch_id, updates_df)
        assert table.name != stops_after, "stopped"
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(IncrementalTable, "upsert", upsert_then_fail)
        RevisionLogJob(store).catch_up(
            arrive(
                "raw_observations",
                record("A", month(0), 1),
                record("A", month(0), ".", RUN_DATE),
            )
        )
    assert rows(RevisionLogJob(store).catch_up(arrive("raw_observations")), "kind") == [
        ("blanked",)
    ]


def test_regime_refresh_relabels_only_economies_in_micro_batch(
    spark, arrive, store, either_selection
):
    def refresh_and_count_months(records: list[dict], bars: list[dict]) -> list[tuple]:
        streams = arrive("raw_observations", *records), arrive("price_bars", *bars)
        return rows(
            RegimeRefreshJob(store).catch_up(*streams).groupBy("economy_id").count()
        )

    assert refresh_and_count_months(
        [record("DFF", "1985-02-01", 1, economy_id=economy) for economy in (1, 2)], []
    ) == [(1, 2), (2, 2)]
    assert refresh_and_count_months(
        [record("REGIONAL", month(0), 1, economy_id=2)],
        [make_price_bar(month(0), 100.0)],
    ) == [(1, 421), (2, 2)]
    assert rows(
        RegimeRefreshJob(store)
        .store.read("labels/changes")
        .select("economy_id")
        .distinct()
    ) == [(1,)]


def test_landed_job_deduplicates_documents_and_quarantines_malformed_ones(
    arrive, store
):
    newer_file = make_landed_file("A", RUN_DATE, make_payload({month(0): 2}))
    older_file = make_landed_file("A", FIRST_FETCH, make_payload({month(0): 5}))
    LandedObservationsJob(store).catch_up(
        arrive(
            "landed_files",
            newer_file,
            make_landed_file("B", RUN_DATE, '{"observations": ['),
        )
    )
    current_df = LandedObservationsJob(store).catch_up(
        arrive("landed_files", older_file, newer_file)
    )
    assert rows(current_df, "value", "ingested_at", "n_batches") == [(2, RUN_DATE, 2)]
    assert rows(LandedObservationsJob(store).quarantine.read(), "reason") == [
        ("broken_document",)
    ]


def test_unmatched_file_state_persists_across_restart(arrive, store):
    def run_completeness_job(file: dict) -> list[tuple]:
        return rows(
            BatchCompletenessJob(store).catch_up(arrive("landed_files", file)), "status"
        )

    assert run_completeness_job(
        make_landed_file("A", RUN_DATE, "", "manifest.json")
    ) == [("no_response",)]
    assert run_completeness_job(
        make_landed_file(
            "A", RUN_DATE, "", modified_at=RUN_TIMESTAMP - timedelta(days=90)
        )
    ) == [("late",)]


def test_requests_are_deduplicated_across_restart(arrive, store):
    first_response = make_response(1, "A", None)
    FetchHealthJob(store).catch_up(arrive("provider_responses", first_response))
    health_df = FetchHealthJob(store).catch_up(
        arrive(
            "provider_responses",
            first_response,
            make_response(2, "A", None, http_status=503, attempt=2),
        )
    )
    assert rows(health_df) == [(RUN_TIMESTAMP, 2, 1, 1, 0, 1, 0)]
