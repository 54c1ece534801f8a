"""Tests for the physical plan properties that determine how the library scales."""

import re
from dataclasses import asdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from macrotide.jobs import archive, landed, update
from macrotide.jobs.build import WarehouseBuild
from macrotide.jobs.holdings import Holdings
from macrotide.jobs.update import update_warehouse
from macrotide.operators import selection
from macrotide.operators.alignment import pair_on_grid
from macrotide.plans import changes, layout
from macrotide.plans.facts import build_monthly_summaries, observation_facts
from macrotide.plans.provenance import upsert_values
from macrotide.plans.vintages import fetched_values, find_revisions, vintage_history
from macrotide.plans.warehouse import Warehouse
from macrotide.quality import suite
from macrotide.quality.suite import failures_in
from macrotide.queries.common import load_warehouse
from macrotide.queries.registry import all_queries
from macrotide.queries.statements import render_statement
from macrotide.session import apply_defaults, materialize
from macrotide.settings import SignalSettings
from macrotide.streaming.observations import (
    CurrentObservationsJob,
    MonthlyMeansJob,
    RevisionLogJob,
)
from tests.inputs import RUN_DATE, SECOND_FETCH, make_series_entry, record
from tests.support import assert_matches_sql, connect_duckdb, rows

FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "SinglePartition",
)


@pytest.fixture
def plan_of(spark, capsys, monkeypatch):
    """Disable size-based broadcast joins and yield a function that returns a DataFrame's physical plan."""

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(selection, "MAX_BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def saved(monkeypatch) -> dict[str, DataFrame]:
    """Capture the DataFrames saved by a warehouse update, keyed by table name."""
    saved_dfs = {}
    original_save = update._WarehouseUpdate._save

    def spy_save(build, name: str, df: DataFrame) -> DataFrame:
        saved_dfs[name] = df
        return original_save(build, name, df)

    monkeypatch.setattr(update._WarehouseUpdate, "_save", spy_save)
    return saved_dfs


def test_regime_scans_each_input_once_and_shuffles_once_after_union(
    spark, data_dirs, plan_of
):
    plan = plan_of(load_warehouse(spark, data_dirs["sample"]).regime)
    assert plan.count("FileScan") == 2
    assert "PushedFilters: [In(series_id" in plan
    assert plan[: plan.index("Union")].count("Exchange") == 1
    assert plan[: plan.index("Union")].count("Window [") <= 9


def test_staging_partially_deduplicates_before_shuffle(spark, data_dirs, plan_of):
    plan = plan_of(load_warehouse(spark, data_dirs["sample"]).stage_observations)
    assert plan.count("Exchange") == 1
    assert re.search(
        r"hashpartitioning\(series_id.*economy_id.*observation_date.*\n.*WindowGroupLimit.*Partial",
        plan,
    )


def test_fact_table_quality_checks_share_one_scan_and_one_shuffle(
    spark, data_dirs, plan_of
):
    warehouse = load_warehouse(spark, data_dirs["awkward"])
    tables = {
        name: materialize(warehouse.table(name), name)
        for name in ("observation_facts", "series_dimension")
    }
    plan = plan_of(
        failures_in(Warehouse({}, given=tables), "observation_facts", RUN_DATE)
    )
    assert plan.count("FileScan") == plan.count("Exchange") == len(tables)


def test_build_validates_bucketed_facts_without_shuffle(
    inputs, store, plan_of, monkeypatch
):
    failures_by_table = {}

    def spy_failures_in(warehouse, table, *args):
        return failures_by_table.setdefault(table, failures_in(warehouse, table, *args))

    monkeypatch.setattr(suite, "failures_in", spy_failures_in)
    update_warehouse(
        Holdings(inputs(raw_observations=[record("A", "2020-01-01", 1)]), store),
        RUN_DATE,
    )
    plan_prefix, _, _ = plan_of(failures_by_table["observation_facts"]).partition(
        "Bucketed: true"
    )
    assert plan_prefix.count("FileScan") == 1 and "Exchange" not in plan_prefix


def test_upsert_shuffles_only_landed_files(inputs, store, plan_of):
    tables = inputs(raw_observations=[record("A", "2020-01-01", 1)])
    landed.upsert_landed_files(
        landed.write_current_values(Warehouse(tables).current_values, store),
        tables["landed_files"],
        store,
    )
    merged_df = upsert_values(landed.read_current_values(store), tables["landed_files"])
    plan_prefix, _, plan_suffix = plan_of(merged_df).partition("Bucketed: true")
    assert (
        "Exchange" not in plan_prefix
        and plan_suffix.count("Exchange") == 1
        and merged_df.count() == 1
    )


def test_row_checks_rescan_table_only_if_write_metrics_report_invalid_rows(
    inputs, store, plan_of, monkeypatch
):
    invalid_entry = make_series_entry("series", 0, "A", pillar="?")
    tables = inputs(
        raw_observations=[record("A", "2020-01-01", 1)], series_entries=[invalid_entry]
    )
    build = WarehouseBuild(
        tables, store, tables=["stage_observations", "series_dimension"]
    )
    written_dfs = {}
    original_write = store.write
    monkeypatch.setattr(
        store,
        "write",
        lambda name, df, *args: original_write(
            name, written_dfs.setdefault(name, df), *args
        ),
    )
    assert build.metrics("observations") == {"n_rows": 1, "n_faulty": 0}
    assert build.test("test_failures/observations", RUN_DATE).isEmpty()
    assert "FileScan" not in plan_of(written_dfs["test_failures/observations"])
    failures_df = build.test("test_failures/series_dimension", RUN_DATE)
    assert rows(failures_df, "test_name", "detail") == [("pillar_accepted", "?")]


@pytest.mark.parametrize("how", ["left_semi", "left_anti", "inner"])
def test_bloom_filter_prunes_unmatched_rows_before_shuffle_and_preserves_result(
    spark, plan_of, how
):
    df = spark.range(100_000).selectExpr("int(nullif(id div 2, 7)) as key", "id")
    keys_df = spark.range(0, 50_000, 25).selectExpr("id as key")
    candidates_df, unmatched_df = selection.BloomFilter(keys_df, ["key"], 2000).split(
        df
    )
    assert (
        4000 <= candidates_df.count() < 5500
        and candidates_df.count() + unmatched_df.count() == 100_000
    )
    filtered_df = selection.JoinPrefilter(keys_df, ["key"], how, where="id % 3 = 0").of(
        df
    )
    assert re.search(
        r"(?s)Exchange hashpartitioning\(cast\(key.*BroadcastHashJoin",
        plan_of(filtered_df),
    )
    assert rows(filtered_df) == rows(df.join(keys_df, "key", how).filter("id % 3 = 0"))


def test_panel_is_replicated_once_for_few_variants_regardless_of_partition_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2000)
    panels_df = session.range(50, numPartitions=1)
    variants_df = session.range(17, numPartitions=1).selectExpr("id as variant")
    paired_df = pair_on_grid(panels_df, ["id"], variants_df, ["variant"]).coalesce(1)
    assert (
        len(pairs := rows(paired_df, "id", "variant", "cell"))
        == len({pair[:2] for pair in pairs})
        == 50 * 17
    )
    assert len({(panel, cell) for panel, _, cell in pairs}) == 50


@pytest.mark.parametrize(
    "name", ["check_mixed_units", "check_orphan_series", "withdrawn_observations"]
)
def test_non_broadcast_prefilter_still_reduces_records_before_shuffle(
    spark, data_dirs, plan_of, name
):
    result = all_queries()[name](spark, data_dirs["awkward"])
    scan_prefixes = re.split(r"FileScan parquet \[[^\]]*obs_date", plan_of(result))[:-1]
    assert scan_prefixes and all(
        "Partial" in prefix.rpartition("Exchange")[2] for prefix in scan_prefixes
    )
    assert_matches_sql(
        result, connect_duckdb(data_dirs["awkward"]), render_statement(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "formula_series",
        "formula_problems",
        "backfill_full_history",
        "archive_landed_batches",
    ],
)
def test_non_broadcast_prefilter_matches_reference_sql(spark, data_dirs, plan_of, name):
    assert_matches_sql(
        all_queries()[name](spark, data_dirs["awkward"]),
        connect_duckdb(data_dirs["awkward"]),
        render_statement(name),
    )


def test_plan_shape_is_independent_of_scenario_count(spark, inputs, plan_of):
    def run_scenarios(count: int) -> DataFrame:
        scenarios = [
            {"scenario": str(n), **asdict(SignalSettings(memory_months=n + 1))}
            for n in range(count)
        ]
        tables = inputs(
            scenarios=scenarios, raw_observations=[record("DFF", "1985-02-01", 1)]
        )
        return all_queries()["scenario_label_changes"](spark, tables.folder)

    small_df = run_scenarios(17)
    large_df = run_scenarios(12_000)
    plan_nodes = [
        re.findall(r"FileScan|Window \[|\w*Exchange|\w+Join|Cartesian", plan_of(df))
        for df in (small_df, large_df)
    ]
    assert plan_nodes[0] == plan_nodes[1] and plan_nodes[0].count("FileScan") == 4
    assert set(plan_nodes[0]) == {"FileScan", "Window [", "Exchange", "SortMergeJoin"}
    assert large_df.count() == 3 * 12_000


@pytest.mark.parametrize(
    "name",
    [
        "check_expected_labels",
        "check_mixed_units",
        "composite_score_at_turns",
        "current_reading",
        "fill_missing_long_yield",
        "formula_series",
        "growth_columns",
        "monitor_caps",
        "refresh_plan",
        "season_what_if",
        "series_dimension",
        "spread_peak_timing",
        "stance_real_time",
        "state_outlook",
        "withdrawn_observations",
        "yield_curve",
    ],
)
def test_plan_has_no_forbidden_nodes_and_broadcasts_only_rules_and_bloom_filters(
    spark, data_dirs, plan_of, name
):
    plan = plan_of(all_queries()[name](spark, data_dirs["sample"]))
    assert not [operator for operator in FORBIDDEN_PLAN_NODES if operator in plan]
    assert plan.count("BroadcastExchange") == plan.count(
        "FileScan parquet [list_name"
    ) + plan.count("[bit_or(")


def test_build_stages_in_one_shuffle_and_splits_only_large_economies(
    inputs, store, plan_of, saved, monkeypatch
):
    monkeypatch.setattr(layout, "_SERIES_PER_LANE", 4)
    series_counts = {1: 40, 2: 4}
    records = [
        record(f"S{n}", "2020-01-01", 1, economy_id=economy)
        for economy, count in series_counts.items()
        for n in range(count)
    ]
    tables = inputs(
        raw_observations=[
            *records,
            *(row | {"ingested_at": SECOND_FETCH} for row in records),
        ]
    )
    built_tables = update_warehouse(Holdings(tables, store), RUN_DATE)
    assert plan_of(saved["stage_observations"]).count("Exchange hashpartitioning") == 1
    assert "Exchange" not in plan_of(saved["all_observations"])
    assert rows(built_tables["stage_observations"]) == rows(
        Warehouse(tables).stage_observations
    )
    file_counts = dict(
        rows(
            built_tables["file_index"]
            .filter("table_name = 'stage_observations'")
            .groupBy("economy_id")
            .count()
        )
    )
    assert file_counts[1] > 1 and file_counts[2] == 1


def test_row_level_diff_covers_only_changed_years(spark, monkeypatch):
    date_expr = "date_add(date '1990-01-01', int(id)) as observation_date"
    before_df = spark.range(10_000).selectExpr(
        "1L as economy_id",
        "string(null) as series_id",
        date_expr,
        "double(id) as value",
    )
    after_df = before_df.replace(9999.0, 0.5, "value").union(
        before_df.filter("value = 9998")
    )
    compared_dfs = []
    original_unmatched_rows = changes.unmatched_rows
    monkeypatch.setattr(
        changes,
        "unmatched_rows",
        lambda old_df, *args: compared_dfs.append(old_df)
        or original_unmatched_rows(old_df, *args),
    )
    changes_df = changes.mart_changes(
        {"observation_facts": before_df}, {"observation_facts": after_df}
    )
    assert rows(changes_df, "row_key", "change") == [
        ("2017-05-17", "updated"),
        ("2017-05-18", "updated"),
    ]
    assert compared_dfs[0].count() < 366


def test_small_key_set_is_broadcast_despite_loose_count_upper_bound(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_ROWS", 10)
    filtered_df = selection.JoinPrefilter(spark.range(3), ["id"], count=1000).of(
        spark.range(100)
    )
    assert (
        "Exchange hashpartitioning" not in plan_of(filtered_df)
        and filtered_df.count() == 3
    )


def test_downstream_tables_do_not_reshuffle_stored_monthly_tables(
    inputs, store, plan_of, saved
):
    update_warehouse(
        Holdings(inputs(raw_observations=[record("DFF", "2020-01-01", 1)]), store),
        RUN_DATE,
    )
    for name in (
        "monitor_caps",
        "stance_episodes",
        "test_failures/regime",
        "test_failures/indicator_monitor",
    ):
        assert "Exchange hashpartitioning(economy_id" not in plan_of(saved[name]), name


def test_stored_and_intermediate_tables_use_zstd_compression(spark, store):
    numbers_df = spark.range(9, numPartitions=1)
    for df in (store.write("numbers", numbers_df), materialize(numbers_df, "numbers")):
        [file] = df.inputFiles()
        assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_initial_archive_copies_input_records_without_shuffle_or_sort(
    inputs, store, plan_of, monkeypatch
):
    tables = inputs(
        raw_observations=[record(f"S{number}", "2020-01-01", 1) for number in range(5)]
    )
    written_dfs = []
    df_class = type(tables["raw_observations"])
    monkeypatch.setattr(selection, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(
        df_class,
        "write",
        property(
            lambda df, write=df_class.write.fget: written_dfs.append(df) or write(df)
        ),
    )
    archive.archive_verified_batches(tables, store)
    copy_plans = [plan_of(df) for df in written_dfs if "obs_date" in df.columns]
    assert copy_plans and not [
        plan
        for plan in copy_plans
        if "Sort" in plan or "Exchange hashpartitioning" in plan
    ]
    assert rows(archive.read_archive(store, "raw_observations")) == rows(
        tables["raw_observations"]
    )


def test_streamed_values_are_merged_and_aggregated_in_one_shuffle(
    inputs, store, plan_of
):
    job = MonthlyMeansJob(store)
    tables = inputs(raw_observations=[record("A", "2020-01-01", 1)])
    job.apply(job.prepare(tables["raw_observations"]), 0)
    assert plan_of(build_monthly_summaries(job.values.read())).count("Exchange") == 1


def test_formula_partition_count_scales_with_value_count(spark, inputs, monkeypatch):
    monkeypatch.setattr("macrotide.plans.derived._VALUES_PER_TASK", 2)
    records = [
        record(series, f"2020-01-{day}", 1) for series in "AB" for day in range(10, 22)
    ]
    tables = inputs(
        raw_observations=records,
        series_entries=[make_series_entry("derived", 0, "SUM", formula="A + B")],
    )
    sums_df = all_queries()["formula_series"](spark, tables.folder)
    assert (
        sums_df.rdd.getNumPartitions() == 12 and rows(sums_df, "value") == [(2,)] * 12
    )


def test_recession_flags_are_broadcast_to_facts_with_sort_merge_fallback(
    spark, plan_of, monkeypatch
):
    def make_monthly_series(series_id: str, start_date: str) -> DataFrame:
        date_expr = f"add_months(date '{start_date}', int(id)) as observation_date"
        return spark.range(400).selectExpr(
            "id div 200 as economy_id",
            f"'{series_id}' as series_id",
            date_expr,
            "id as value",
        )

    flags_df = (
        make_monthly_series("USREC", "1960-01-01")
        .filter("value % 3 = 0 and economy_id = 0")
        .union(make_monthly_series("USREC", "1960-01-02"))
    )
    for broadcast_limit, expected_join in (
        (10, "BroadcastHashJoin"),
        (-1, "SortMergeJoin"),
    ):
        monkeypatch.setattr(selection, "MAX_BROADCAST_ROWS", broadcast_limit)
        facts_df = observation_facts(
            make_monthly_series("A", "1960-01-15"),
            flags_df.drop("value").selectExpr("*", "1 as value"),
        )
        assert expected_join in plan_of(facts_df)
        assert rows(facts_df, "value", "is_recession") == [
            (n, n < 200 and n % 3 == 0) for n in range(400)
        ]


def test_streamed_fetches_are_merged_and_compared_in_one_shuffle_and_one_sort(
    inputs, store, plan_of
):
    job = RevisionLogJob(store)
    tables = inputs(raw_observations=[record("A", "2020-01-01", 1)])
    job.apply(job.prepare(tables["raw_observations"]), 0)
    plan = plan_of(find_revisions(job.fetched.read()))
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_change_rates_use_one_shuffle_and_one_sort(spark, data_dirs, plan_of):
    plan = plan_of(all_queries()["fetch_change_rates"](spark, data_dirs["awkward"]))
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_vintage_history_uses_one_shuffle_one_sort_and_no_aggregate(
    spark, data_dirs, plan_of
):
    plan = plan_of(
        vintage_history(
            fetched_values(load_warehouse(spark, data_dirs["awkward"]).records)
        )
    )
    assert (
        plan.count("Exchange") == plan.count("Sort [") == 1 and "Aggregate" not in plan
    )


def test_duplicate_key_check_uses_one_shuffle(spark, data_dirs, plan_of):
    assert (
        plan_of(
            all_queries()["check_repeated_keys"](spark, data_dirs["awkward"])
        ).count("Exchange")
        == 1
    )


def test_current_observations_job_ranks_records_in_one_sort(inputs, store, plan_of):
    records = [record("A", "2020-01-01", 2, SECOND_FETCH), record("A", "2020-01-01", 3)]
    job = CurrentObservationsJob(store)
    job.apply(inputs(raw_observations=records)["raw_observations"], 0)
    assert plan_of(job.result()).count("Sort [") == 1 and rows(
        job.result(), "value"
    ) == [(2,)]


def test_signal_replay_partition_count_scales_with_record_count(
    spark, inputs, plan_of, monkeypatch
):
    monkeypatch.setattr("macrotide.studies.real_time._RECORDS_PER_TASK", 1)
    tables = inputs(
        raw_observations=[record("DFF", f"2020-01-{day}", 1) for day in range(10, 22)]
    )
    plan = plan_of(all_queries()["stance_real_time"](spark, tables.folder))
    assert (
        re.search(r"Exchange hashpartitioning\(economy_id#\d+L, 12\)", plan)
        and ", Partial" not in plan
    )


def test_scan_partition_size_is_capped_at_low_parallelism(spark, tmp_path):
    session = apply_defaults(spark.newSession())
    file = tmp_path / "lines.txt"
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    file.write_bytes(b"line\n" * (4 << 20))
    assert session.read.text(str(file)).rdd.getNumPartitions() == 3
