"""Tests for the keyed operators, using hand-written cases and plain Python reference results on random data."""

import math
import random
import statistics
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns
from macrotide.operators import assertions
from macrotide.operators.alignment import asof_join, interval_join, value_months_before
from macrotide.operators.clustering import k_means
from macrotide.operators.medians import distributed_median, compute_median_and_mad
from macrotide.operators.resampling import fill_missing_months
from macrotide.operators.sequences import (
    forward_fill,
    debounce,
    rolling_mean,
    ordered_window,
    mark_runs,
)
from macrotide.operators.versions import build_version_history, keep_greatest, upsert
from tests.support import column, month, rows
from tests.support import sort_rows as sorted_rows

KEY_COLUMNS = ["key"]


def day(offset: int) -> date:
    return date(2020, 1, 1) + timedelta(days=offset)


@pytest.fixture
def monthly(frame):
    return lambda dtype, values: frame(
        f"key int, month date, x {dtype}",
        [(1, month(n), x) for n, x in enumerate(values)],
    )


def test_keep_greatest_deduplicates_and_ranks_nulls_lowest(frame):
    df = frame(
        "key int, a int, b int",
        [(1, 1, 9), (1, 2, None), (1, 2, 0), (1, 2, 0), (1, None, 9), (2, None, None)],
    )
    assert rows(keep_greatest(df, KEY_COLUMNS, ["a", "b"])) == [
        (1, 2, 0),
        (2, None, None),
    ]


def test_reverting_to_an_earlier_value_creates_a_new_version(frame):
    fetches_df = frame(
        "key int, day date, value int",
        [(1, day(2 * n), value) for n, value in enumerate([5, 5, None, None, 5])],
    )
    assert rows(build_version_history(fetches_df, KEY_COLUMNS, "day")) == [
        (1, 1, 5, day(0), day(3), 2),
        (1, 2, None, day(4), day(7), 2),
        (1, 3, 5, day(8), None, 1),
    ]


def test_upsert_applies_source_rows_with_equal_or_newer_timestamp(frame):
    target_df = frame(
        "key int, value int, at int", [(1, 1, 5), (2, 1, 5), (3, None, 5), (4, 1, 5)]
    )
    source_df = frame(
        "key int, value int, at int",
        [(1, 9, 4), (2, None, 5), (3, None, 6), (5, None, 1)],
    )
    assert rows(upsert(target_df, source_df, KEY_COLUMNS, "at")) == [
        (1, 1, 5, "kept"),
        (2, None, 5, "revised"),
        (3, None, 6, "confirmed"),
        (4, 1, 5, "kept"),
        (5, None, 1, "inserted"),
    ]


def test_forward_fill_and_rolling_mean(monthly):
    window = ordered_window(KEY_COLUMNS)
    df = derive_columns(
        monthly("int", [None, 1, None, None, None, 5, 6, 10]),
        bounded=forward_fill("x", window, 2),
        unbounded=forward_fill("x", window),
        mean=rolling_mean("x", window, 3),
    )
    assert column(df, "bounded") == [None, 1, 1, 1, None, 5, 6, 10]
    assert column(df, "unbounded") == [None, 1, 1, 1, 1, 5, 6, 10]
    assert column(df, "mean") == [None] * 7 + [7]


def test_debounce_matches_reference_loop(frame):
    rng, data = random.Random(2), []
    for key in range(200):
        min_streak, state, history = key % 5, None, []
        for n in range(20):
            reading = rng.choice(["a", "a", "b", "c", None])
            if reading:
                history.append(reading)
                state = (
                    reading if len(set(history[-max(min_streak, 1) :])) == 1 else state
                )
            data.append((key, month(n), reading, min_streak, state))
    readings_df = frame(
        "key int, month date, reading string, needed int, wanted string", data
    )
    assert (
        debounce(readings_df, "state", "reading", ordered_window(KEY_COLUMNS), "needed")
        .where("not (state <=> wanted)")
        .isEmpty()
    )


def test_mark_runs_adds_run_start_and_previous_state(monthly):
    runs_df = mark_runs(
        monthly("string", [None, "a", "a", "b", "a"]), "x", ordered_window(KEY_COLUMNS)
    )
    assert column(runs_df, "run_start") == [month(n) for n in (0, 1, 1, 3, 4)]
    assert column(runs_df, "state_before_run") == [None, None, None, "a", "b"]


def test_fill_missing_months_spans_start_to_last_marked_month(frame):
    sparse_rows = [
        (1, -3, 9, True),
        (1, 1, 1, False),
        (1, 3, 3, True),
        (1, 6, 9, False),
        (2, -1, 9, True),
        (3, 2, 9, False),
    ]
    df = frame(
        "key int, month date, x int, marked boolean",
        [(key, month(n), x, marked) for key, n, x, marked in sparse_rows],
    )
    assert rows(fill_missing_months(df, KEY_COLUMNS, month(0), "marked")) == [
        (1, month(n), x) for n, x in enumerate([None, 1, None, 3])
    ]


def test_asof_join_matches_brute_force_search(frame):
    rng = random.Random(3)
    left = [(rng.randrange(4), rng.randrange(30)) for _ in range(150)]
    right = {
        (rng.randrange(3), rng.randrange(30)): rng.choice([None, 1, 2, 3])
        for _ in range(30)
    }
    expected = [
        (
            key,
            at,
            right.get(
                max(
                    (
                        right_key
                        for right_key in right
                        if right_key[0] == key and right_key[1] <= at
                    ),
                    default=None,
                )
            ),
        )
        for key, at in left
    ]
    right_df = frame(
        "key int, at int, x int", [(*right_key, x) for right_key, x in right.items()]
    )
    assert rows(
        asof_join(frame("key int, at int", left), right_df, KEY_COLUMNS, "at")
    ) == sorted_rows(expected)


@pytest.mark.parametrize("months", [1, 12])
def test_value_months_before_clamps_to_month_end(frame, months):
    offsets = sorted(random.Random(4).sample(range(-400, 500), 700))
    target_dates = [
        (pd.Timestamp(day(offset)) - pd.DateOffset(months=months)).date()
        for offset in offsets
    ]
    expected = [
        max((offset for offset in offsets if day(offset) <= target), default=None)
        for target in target_dates
    ]
    df = frame(
        "key int, day date, x int", [(1, day(offset), offset) for offset in offsets]
    )
    assert (
        column(
            derive_columns(
                df, back=value_months_before("x", KEY_COLUMNS, "day", months)
            ),
            "back",
            order="day",
        )
        == expected
    )


def test_interval_join_matches_nested_loop_join(frame):
    rng = random.Random(5)
    points = [(rng.randrange(2), day(50 * rng.randrange(30))) for _ in range(60)]
    intervals = [
        (rng.randrange(2), day(50 * rng.randrange(30)), day(50 * rng.randrange(30)))
        for _ in range(25)
    ]
    points += [(0, date(1850, 1, 1)), (0, date(2500, 1, 1))]
    intervals += [
        (0, date(1851, 1, 1), date(9999, 12, 31)),
        (0, date(1700, 1, 1), date(2499, 1, 1)),
    ]
    expected = [
        (key, at, start, end)
        for key, at in points
        for interval_key, start, end in intervals
        if key == interval_key and start <= at <= end
    ]
    intervals_df = frame(
        "key int, lo date, hi date",
        [*intervals, (0, None, day(900)), (0, day(0), None)],
    )
    assert rows(
        interval_join(
            frame("key int, at date", points),
            intervals_df,
            KEY_COLUMNS,
            "at",
            "lo",
            "hi",
        )
    ) == sorted(expected)


@pytest.mark.parametrize("bins", [3, 20, 10_000])
def test_distributed_median_is_exact_for_any_bin_count(frame, bins):
    rng = random.Random(6)
    groups = [
        [rng.gauss(0, 1) for _ in range(size)] for size in (1, 2, 3, 4, 101, 5000, 5001)
    ]
    groups += [
        [0.0] * 500 + [1.0] * 500,
        [2.0] * 700,
        [float(rng.randrange(5)) for _ in range(900)],
    ]
    groups += [
        [-math.inf, -1e308, *map(float, range(50)), 1e308, math.inf],
        [5e-324 * step for step in range(7)],
    ]
    df = frame(
        "key int, x double",
        [(0, None), *((key, x) for key, group in enumerate(groups) for x in group)],
    )
    medians_df = distributed_median(df.repartition(7), KEY_COLUMNS, "x", bins)
    assert rows(medians_df) == [
        (key, statistics.median(group)) for key, group in enumerate(groups)
    ]


def test_median_and_mad_are_robust_to_an_outlier(frame):
    df = frame(
        "key int, value double", [(1, float(value)) for value in (1, 2, 3, 4, 5, 100)]
    )
    assert rows(compute_median_and_mad(df, KEY_COLUMNS)) == [(1, 6, 100, 3.5, 1.5)]


@pytest.mark.parametrize(
    ("places", "n_clusters"), [((0, 0, 0, 1, 10, 11, 30), 4), ((1, 1, 2), 2)]
)
def test_k_means_reseeds_empty_clusters_while_distinct_points_remain(
    frame, places, n_clusters
):
    clustered_df, centroids = k_means(
        frame("x double", [(x / 3,) for x in places]), ["x"], 4, initial=F.lit(0)
    )
    assert len(centroids) == len(set(rows(clustered_df, "cluster"))) == n_clusters


def test_k_means_raises_when_not_converged(frame):
    with pytest.raises(RuntimeError, match="not converged"):
        k_means(
            frame("x double", [(x,) for x in range(9)]),
            ["x"],
            2,
            initial=F.lit(0),
            max_steps=1,
        )


def test_each_assertion_detects_its_violation(frame):
    states = [
        (0, "restore"),
        (1, "normal"),
        (4, "restore"),
        (5, "restore"),
        (6, None),
        (6, None),
    ]
    df = frame(
        "key int, month date, x string", [(1, month(n), state) for n, state in states]
    )
    assert (
        rows(df.where(assertions.has_null(["key", "x"])), "month") == [(month(6),)] * 2
    )
    assert rows(df.where(assertions.has_unaccepted_value({"x": ["restore"]})), "x") == [
        ("normal",)
    ]
    assert rows(assertions.find_duplicate_keys(df, ["key", "month"])) == [
        (1, month(6), 2)
    ]
    assert rows(
        assertions.find_orphans(df, frame("x string", [("restore",)] * 2), ["x"]), "x"
    ) == [("normal",)]
    assert rows(assertions.find_missing_months(df, KEY_COLUMNS)) == [
        (1, month(2)),
        (1, month(3)),
    ]
    assert column(
        assertions.find_invalid_transitions(
            df, KEY_COLUMNS, "x", "restore", ["restore"]
        ),
        "previous",
    ) == [None, "normal"]
