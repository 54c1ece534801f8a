"""Compare approximate, model-based and replayed query results against brute-force reference implementations."""

import calendar
import hashlib
import json
import random
import re
from collections import Counter
from datetime import date

import duckdb
import numpy as np
import pandas as pd
import pytest

from macrotide.models import macro_states, recession
from macrotide.plans.curves import TENORS
from macrotide.queries.statements import render_statement
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    sort_rows,
    rows,
    run_reference_sql,
)


def parametrize_query(name: str) -> pytest.MarkDecorator:
    return pytest.mark.parametrize(
        ("query", "data"), [(name, "sample"), (name, "awkward")]
    )


@parametrize_query("approx_series_caps")
def test_series_caps_use_approximate_median_and_mad(result, data_dir):
    def is_approx_median(estimate: float, values: pd.Series) -> bool:
        return max((values < estimate).mean(), (values > estimate).mean()) <= 0.51

    values_by_series = (
        run_reference_sql(data_dir, "known_values")
        .groupby(["economy_id", "series_id"])
        .value
    )
    caps = result.to_pandas()
    assert len(caps) == values_by_series.ngroups
    for cap in caps.itertuples():
        values = values_by_series.get_group((cap.economy_id, cap.series_id))
        assert (cap.n_values, cap.observed_max) == (len(values), values.max())
        assert is_approx_median(cap.med, values) and is_approx_median(
            cap.mad, (values - cap.med).abs()
        )
        assert (cap.cap, cap.is_clipped) == (
            cap.med + 6 * cap.mad,
            cap.observed_max > cap.cap,
        )


@parametrize_query("approx_indicator_percentiles")
def test_indicator_percentiles_are_within_rank_error(result, data_dir):
    readings = {}
    for row in run_reference_sql(data_dir, "indicator_monitor").itertuples():
        readings.setdefault((row.indicator, row.month), []).append(row)
    bands = result.to_pandas()
    assert len(bands) == len(readings)
    for band in bands.itertuples():
        group = readings[band.indicator, band.month]
        assert (band.n_economies, band.n_flag_on) == (
            len(group),
            sum(row.flag_on is True for row in group),
        )
        for quantile, estimate in [(0.1, band.p10), (0.5, band.p50), (0.9, band.p90)]:
            assert estimate in {row.value for row in group}
            assert sum(row.value < estimate for row in group) <= (
                quantile + 0.01
            ) * len(group)
            assert sum(row.value > estimate for row in group) <= (
                1.01 - quantile
            ) * len(group)


@parametrize_query("approx_raw_volume")
def test_raw_volume_estimates_are_close_to_exact_counts(result, data_dir):
    exact_counts = connect_duckdb(data_dir).sql(
        """
        select coalesce(month, 'all'), count(*), count(distinct (economy_id, series_id)),
               count(distinct (economy_id, series_id, obs_date)) filter (obs_date is not null)
        from (select *, strftime(ingested_at, '%Y-%m') as month from raw_observations) group by rollup (month)"""
    )
    for actual, expected in zip(
        rows(result), sort_rows(exact_counts.fetchall()), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03)


@parametrize_query("stance_real_time")
def test_real_time_stance_matches_point_in_time_rebuild(result, data_dir):
    labels_sql = f"select economy_id, month, season, phase, stance from ({render_statement('regime')})"
    current_labels = {
        row[:2]: row[2:] for row in connect_duckdb(data_dir).sql(labels_sql).fetchall()
    }
    ingest_months = connect_duckdb(data_dir).sql(
        "select distinct year(ingested_at), month(ingested_at) from raw_observations"
    )
    expected = []
    for year, month in ingest_months.fetchall():
        as_of = date(year, month, calendar.monthrange(year, month)[1])
        as_of_connection = connect_duckdb(data_dir)
        for table in ("raw_observations", "price_bars"):
            as_of_connection.read_parquet(f"{data_dir}/{table}.parquet").filter(
                f"ingested_at <= '{as_of}'"
            ).create_view(table)
        for row in as_of_connection.sql(
            f"{labels_sql} qualify month = max(month) over (partition by economy_id)"
        ).fetchall():
            expected.append(
                (
                    as_of,
                    *row,
                    *current_labels[row[:2]],
                    row[-1] != current_labels[row[:2]][-1],
                )
            )
    assert rows(result) == sort_rows(expected)


@parametrize_query("macro_state_clusters")
def test_macro_state_clusters_converge_with_lower_inertia_than_phases(result, data_dir):
    months = run_reference_sql(data_dir, "regime").dropna(
        subset=list(macro_states.FEATURES)
    )
    clustered = result.to_pandas()
    merged = months.merge(
        clustered, on=["economy_id", "month", "phase"], validate="one_to_one"
    )
    assert len(merged) == len(months) == len(clustered)

    features = merged[list(macro_states.FEATURES)]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(merged.cluster).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert merged.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(merged)), merged.cluster], abs=1e-8
    )
    assert (distances.argmin(axis=1) == merged.cluster).mean() >= 0.98
    assert (merged.distance**2).sum() <= (
        (points - points.groupby(merged.phase).transform("mean")) ** 2
    ).to_numpy().sum()


@parametrize_query("recession_probability")
def test_recession_model_matches_logistic_regression_on_training_split(
    result, data_dir
):
    months = run_reference_sql(data_dir, "monthly_panel").sort_values(
        ["economy_id", "month"]
    )
    future_flags = pd.concat(
        [months.groupby("economy_id").rec.shift(-step) for step in range(1, 13)], axis=1
    )
    months["wanted"] = (
        (future_flags == 1)
        .any(axis=1)
        .astype(float)
        .where(future_flags.notna().all(axis=1))
    )
    months = months.dropna(subset=list(recession.FEATURES))
    predicted = result.to_pandas()
    merged = months.merge(predicted, on=["economy_id", "month"])
    assert len(merged) == len(months) == len(predicted)
    assert np.array_equal(merged.label, merged.wanted, equal_nan=True)
    years = merged.month.map(lambda month: month.year)
    splits = np.select(
        [merged.label.isna(), years < 2010, years == 2010],
        ["unlabelled", "train", "gap"],
        "test",
    )
    assert list(merged.split) == list(splits)

    design = np.column_stack([np.ones(len(merged)), merged[list(recession.FEATURES)]])
    x = design[splits == "train"]
    y = merged.label[splits == "train"].to_numpy()
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(x.T * (probs * (1 - probs)) @ x, x.T @ (y - probs))
    assert merged.probability.to_numpy() == pytest.approx(
        1 / (1 + np.exp(-design @ weights)), abs=1e-3
    )


@parametrize_query("yield_curve_factors")
def test_yield_curve_factors_match_svd(result, data_dir):
    curves = run_reference_sql(data_dir, "complete_days")[list(TENORS)].to_numpy()
    _, singular_values, components = np.linalg.svd(
        curves - curves.mean(axis=0), full_matrices=False
    )
    expected = [
        (
            i + 1,
            tenor.label,
            float(loading),
            float(singular_values[i] ** 2 / (singular_values**2).sum()),
            len(curves),
        )
        for i, component in enumerate(components[:3])
        for tenor, loading in zip(
            TENORS.values(), component * np.sign(max(component, key=abs)), strict=True
        )
    ]
    assert_same_rows(rows(result), sort_rows(expected))


@parametrize_query("fill_missing_long_yield")
def test_long_yield_estimates_match_least_squares_per_economy(result, data_dir):
    values = run_reference_sql(data_dir, "known_values")
    daily_values = values.pivot(
        index=["economy_id", "observation_date"], columns="series_id", values="value"
    )
    expected = []
    for _, group in daily_values.dropna(subset=["DGS2", "DGS10"]).groupby("economy_id"):
        design, has_target = (
            np.column_stack([np.ones(len(group)), group.DGS2, group.DGS10]),
            group.DGS30.notna(),
        )
        if has_target.sum() >= 30 and np.linalg.matrix_rank(design[has_target]) == 3:
            fitted = pd.Series(
                design
                @ np.linalg.lstsq(design[has_target], group.DGS30[has_target])[0],
                group.index,
            )
            rmse = float(np.sqrt(((fitted - group.DGS30) ** 2).mean()))
            expected += [
                (*key, estimate, rmse, int(has_target.sum()))
                for key, estimate in fitted[~has_target].items()
            ]
    assert expected
    assert_same_rows(rows(result), sort_rows(expected))


@parametrize_query("ingest_equities")
def test_equity_documents_match_downloads_and_checksums(result, data_dir):
    assert_matches_sql(
        result.drop_columns("sha256"),
        connect_duckdb(data_dir),
        render_statement("equity_downloads"),
    )
    for download in result.to_pylist():
        fields = {
            name: download[name]
            for name in (
                "symbol",
                "observation_start",
                "observation_end",
                "observations",
            )
        }
        document = {"count": download["n_observations"], **fields}
        text = json.dumps(
            document,
            sort_keys=True,
            separators=(",", ":"),
            ensure_ascii=False,
            default=str,
        )
        is_landed = download["status"] == "landed"
        assert download["sha256"] == (
            hashlib.sha256(text.encode()).hexdigest() if is_landed else None
        )


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize(
    ("query", "n_rows"),
    {
        "flag_recession_leads": 8,
        "approx_raw_volume": 1,
        "ingest_equities": 0,
        "macro_state_clusters": 0,
        "recession_probability": 0,
        "yield_curve_factors": 0,
        "scenario_sweep": 0,
        "archive_landed_batches": 0,
        "decline_protection": 0,
        "stance_real_time": 0,
        "stream_monthly_means": 0,
        "compact_raw_folder": 0,
        "stance_gauges": 0,
        "provisional_readings": 0,
    }.items(),
)
def test_query_handles_empty_inputs(result, n_rows):
    assert result.num_rows == n_rows


def connect_with_table_overrides(
    data_dir: str, **overrides: str
) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with each named table replaced by the result of its SQL over the original inputs."""
    source_connection = connect_duckdb(data_dir)
    connection = connect_duckdb(data_dir)
    for name, sql in overrides.items():
        connection.from_arrow(source_connection.sql(sql).to_arrow_table()).create_view(
            name
        )
    return connection


BATCH_KEYS_SQL = "economy_id, series_id, ingested_at"
FULL_REQUESTS_SQL = """
    select *, requested_at::date as ingested_at
    from provider_responses where request_params.observation_start is null"""
FULL_RESPONSES_SQL = f"""
    select distinct on (economy_id, series_id) * from ({FULL_REQUESTS_SQL})
    where http_status = 200 and json_type(if(json_valid(payload), payload, null)) = 'OBJECT'
    order by requested_at desc, response_id desc"""


def build_replace_records_sql(documents_sql: str) -> str:
    return f"""select * from raw_observations anti join ({documents_sql}) using ({BATCH_KEYS_SQL}) union all
               select {BATCH_KEYS_SQL}, e ->> 'date', e ->> 'value', e ->> 'realtime_start', e ->> 'realtime_end'
               from (select {BATCH_KEYS_SQL}, unnest(json_extract(payload, '$.observations[*]')) as e from ({documents_sql}))"""


@parametrize_query("compact_raw_folder")
def test_compaction_preserves_every_landed_file_in_pack_or_quarantine(result, data_dir):
    batch_dir_pattern = r"(?:(statistics)/series_id|(equities)/symbol)=([^/]+)/ingested_at=(\d{4}-\d\d-\d\d)"
    batch_file_regex = re.compile(
        rf"{batch_dir_pattern}/(response\.json\.gz|series_meta\.json\.gz|manifest\.json)"
    )
    connection = connect_duckdb(data_dir)
    expected = []
    record_counts = Counter(
        row[:4]
        for row in connection.sql(render_statement("read_raw_folder")).fetchall()
    )
    for economy, path, text in connection.sql(
        "select economy_id, file_path, file_text from landed_files"
    ).fetchall():
        size_and_hash = (len(text.encode()), hashlib.sha256(text.encode()).hexdigest())
        path_match = batch_file_regex.fullmatch(path)
        if path_match and pd.notna(
            day := pd.to_datetime(path_match[4], format="%Y-%m-%d", errors="coerce")
        ):
            batch_key = (path_match[1] or path_match[2], path_match[3], day.date())
            n_records = (
                record_counts[economy, *batch_key]
                if path_match[5].startswith("response")
                else 0
            )
            expected.append(
                (economy, path, "packed", *batch_key, *size_and_hash, n_records)
            )
        else:
            expected.append(
                (economy, path, "stray", None, None, None, *size_and_hash, 0)
            )
    assert_same_rows(rows(result.drop_columns("pack")), sort_rows(expected))
    packs = {
        row
        for row in rows(result.select(["ingested_at", "pack"]))
        if row != (None, None)
    }
    assert (
        len(packs) == len({day for day, _ in packs}) == len({pack for _, pack in packs})
    )


@parametrize_query("provisional_readings")
def test_provisional_readings_match_regime_as_of_reading_date(result, data_dir):
    readings = result.to_pandas().sort_values(["economy_id", "reading_date"])
    label_columns = result.column_names[2:9]
    market_days_sql = f"""select distinct economy_id, observation_date from ({render_statement("current_values")})
                      where observation_date >= '1985-01-01'
                        and (provider = 'equities' or series_id in ('DFF', 'DGS10', 'BAA10Y'))"""
    connection = connect_duckdb(data_dir)
    assert rows(result.select([0, 1])) == sort_rows(
        connection.sql(market_days_sql).fetchall()
    )
    merged = readings.merge(
        run_reference_sql(data_dir, "stance_walk"),
        on=["economy_id", "month"],
        suffixes=("", "_at_end"),
    )
    assert (merged.final_stance == merged.stance_at_end).all()
    assert (readings.overturned == (readings.stance != readings.final_stance)).all()
    previous_stance = (
        readings.groupby("economy_id").stance.shift().fillna(readings.stance)
    )
    assert (readings.switched == (readings.stance != previous_stance)).all()

    actual, rng = rows(result), random.Random(4)
    overturned = [row for row in actual if row[-2]]
    for economy, day, *reading in [
        actual[0],
        *rng.sample(actual, 6),
        *rng.sample(overturned, min(len(overturned), 6)),
    ]:
        exchange_date_sql = (
            "(bar_time + to_minutes(coalesce(utc_offset_minutes, 0)))::date"
        )
        as_of_connection = connect_with_table_overrides(
            data_dir,
            raw_observations=f"select * from raw_observations where economy_id = {economy} and obs_date <= '{day}'",
            price_bars=f"select * from price_bars where economy_id = {economy} and {exchange_date_sql} <= '{day}'",
        )
        last_row = as_of_connection.sql(
            f"select {', '.join(label_columns)} from ({render_statement('regime')}) order by month"
        ).fetchall()[-1]
        assert tuple(reading[: len(label_columns)]) == last_row, (economy, day)
