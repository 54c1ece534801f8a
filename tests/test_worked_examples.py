"""Tests against expected values calculated by hand from the rules. No sample data is required."""

import json
from dataclasses import astuple
from datetime import date

import pytest
from pyspark.sql import functions as F

from macrotide.models.outlook import state_outlook
from macrotide.plans import dashboard, monitor, signals
from macrotide.plans.levels import LEVELS
from macrotide.plans.panel import monthly_panel
from macrotide.plans.rules import rule_table
from macrotide.quality.expectations import find_label_mismatches
from macrotide.queries.registry import all_queries
from macrotide.settings import SignalSettings
from macrotide.sources.inputs import SCHEMAS
from macrotide.studies import conventions, cycles, markets
from macrotide.studies.scenarios import RobustnessStudy
from macrotide.vocabulary import CYCLES, INDICATORS
from tests.inputs import (
    FIRST_FETCH,
    RUN_DATE,
    SECOND_FETCH,
    THIRD_FETCH,
    make_series_metadata,
    make_series_entry,
    record,
)
from tests.support import assert_same_rows, column, month, rows

PANEL_NUMERIC_COLUMNS = {
    *LEVELS,
    *INDICATORS,
    "sma10",
    "claims3",
    "d6_ff",
    "d6_10",
    "eq6",
    "dsp6",
    "ff_3m_ago",
    "y10_3m_ago",
}
COLUMN_TYPES = dict.fromkeys(PANEL_NUMERIC_COLUMNS, "double") | dict.fromkeys(
    CYCLES, "string"
)
COLUMN_TYPES |= dict.fromkeys(signals.FLAG_COLUMNS, "boolean")


@pytest.fixture
def monthly(frame):
    """Build consecutive monthly rows for one economy from column value lists. Other metrics, labels and flags are null."""

    def build(**columns: list):
        schema = ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)
        data = [
            (1, month(offset), *values)
            for offset, values in enumerate(zip(*columns.values(), strict=True))
        ]
        null_columns = {
            name: F.lit(None).cast(dtype)
            for name, dtype in COLUMN_TYPES.items()
            if name not in columns
        }
        return frame(f"economy_id bigint, month date, {schema}", data).withColumns(
            null_columns
        )

    return build


@pytest.fixture
def answer(spark, inputs):
    """Run a named query on the given input tables and return its rows without the economy_id column."""
    return lambda query_name, **tables: rows(
        all_queries()[query_name](spark, inputs(**tables).folder).drop("economy_id")
    )


@pytest.fixture
def indicator_rules(frame):
    def build(**entries: dict | str):
        payloads = {
            key: fields if isinstance(fields, str) else json.dumps(fields)
            for key, fields in entries.items()
        }
        return rule_table(
            frame(
                SCHEMAS["rule_entries"],
                [("indicators", *item) for item in payloads.items()],
            ),
            "indicators",
        )

    return build


def test_panel_formulas(monthly):
    trends = {
        "ff": (1, 0.25),
        "y10": (5, -0.125),
        "y2": (3, 0),
        "lr_ff": (2.5, 0),
        "baa": (2, 0.1),
    }
    trends |= {"spx": (40, 10), "claims": (300, -5), "usd": (80, 2)}
    levels = monthly(
        **{
            name: [start + step * n for n in range(13)]
            for name, (start, step) in trends.items()
        }
    )
    panel = monthly_panel(levels.select("economy_id", "month", *LEVELS))
    expected = {
        "spr": -0.5,
        "y2ff": -1,
        "ffgap": 1.5,
        "d6_ff": 1.5,
        "d6_10": -0.75,
        "eq6": 60,
        "dsp6": 60,
        "claims3": -15,
    }
    expected |= {
        "ff12": 3,
        "y1012": -1.5,
        "baa12": 1.2,
        "usd12": 30,
        "sma10": 115,
        "spxgap": 39.130434783,
    }
    assert (
        panel.filter(F.col("month") == month(12)).select(*expected).first().asDict()
        == expected
    )
    assert column(panel, "sma10") == [None] * 9 + [85, 95, 105, 115]


def test_flags_at_thresholds_and_with_null_inputs(monthly):
    panel = monthly(
        spr=[None, 0, -0.01, 1],
        ff=[None, 2, 2.01, 3],
        lr_ff=[2, 2, 2, None],
        sloos=[None, 0, 0.1, None],
        y2ff=[None, 0, 1, -0.01],
        sahm=[None, 0.49, 0, 0.5],
        spx=[None, 100, 101, 99],
        sma10=[100] * 4,
        claims3=[None, 0, -1, 1],
    )
    flags = signals.build_monthly_flags(panel).withColumn(
        "on", signals.format_active_flags(signals.FLAGS, " ")
    )
    assert [
        row[1:]
        for row in rows(
            flags, "month", "on", "f_s1", "f_s2", "f_s3", "s24", "trigger_reduce"
        )
    ] == [
        ("", False, None, None, 0, False),
        ("", False, False, False, 0, False),
        ("S1 S2 S3 H2 H3", True, True, True, 3, False),
        ("T2 T3 T4", False, None, None, 3, True),
    ]


def test_mistyped_rule_fields_and_malformed_json_parse_as_null(indicator_rules):
    rules = indicator_rules(
        a={"title": "T", "score_t1": "1.5", "clip": True},
        b={"title": ["T"], "score_t1": {"x": 1}, "clip": "true"},
        c='{"title": "T", "clip": true},"x":1',
    )
    expected = [("a", "T", 1.5, 1), ("b", None, None, 0), ("c", None, None, 0)]
    assert rows(rules, "key", "title", "score_t1", "clip") == expected


def test_monitor_scores_at_and_near_thresholds(monthly, indicator_rules):
    rules = indicator_rules(
        claims={"score_rule": "le", "score_t1": 2000, "unit": "k", "flag_key": "S2"},
        spr={"score_rule": "band", "score_t1": 1, "score_t2": 0},
        usd12={"score_rule": "ge", "score_t1": 5, "first_month": str(month(1))},
    )
    regime = monthly(
        claims=[2000, 2001, None],
        spr=[1, 0, -0.01],
        usd12=[9, 5, 4.99],
        f_s2=[True, None, False],
    )
    actual = rows(
        monitor.indicator_monitor(regime, rules),
        "indicator",
        "value",
        "score",
        "flag_on",
    )
    assert actual == [
        *[("claims", 2, 2, True), ("claims", 2.001, -2, None)],
        *[("spr", -0.01, -2, None), ("spr", 0, 0, None), ("spr", 1, 2, None)],
        *[("usd12", 4.99, -2, None), ("usd12", 5, 2, None)],
    ]


def test_caps_are_robust_to_outliers_and_never_below_reference_lines(frame):
    outlier_series = [
        (month(offset), value) for offset, value in enumerate([1, 2, 3, 4, 100])
    ]
    readings = [
        (1, name, ref_lines, 1, *point)
        for name, ref_lines in [("sahm", "0.5|x"), ("baa", "-1|150")]
        for point in outlier_series
    ]
    schema = "economy_id bigint, indicator string, ref_lines string, clip int, month date, value double"
    caps = monitor.monitor_caps(
        frame(schema, [*readings, (1, "spr", None, 0, month(122), 1)])
    )
    assert rows(caps.filter("range_key <> 'since2000'").drop("economy_id")) == [
        ("all", "baa", 3, 1, 100, 150, 150, False),
        ("all", "sahm", 3, 1, 100, 0.5, 9, True),
        ("last10y", "baa", 52, 48, 100, 150, 340, False),
        ("last10y", "sahm", 52, 48, 100, 0.5, 340, False),
    ]


def test_current_reading(monthly, frame):
    regime = monthly(
        stance=["reduce", "restore", "reduce", "reduce"],
        season=["winter"] * 4,
        f_t4=[True] * 4,
    )
    labels = dict.fromkeys(
        CYCLES, frame("key string, label string", [("reduce", "Step aside")])
    )
    reading = dashboard.current_reading(regime.withColumn("f_s1", F.lit(True)), labels)
    assert rows(reading) == [
        (
            1,
            month(3),
            "winter",
            *[None] * 3,
            "reduce",
            "Step aside",
            month(2),
            "restore",
            "S1,T4",
        )
    ]


def test_season_what_if_grid(monthly):
    regime = monthly(
        season=["summer"], ff=[2.1], ff_3m_ago=[2], y10=[3], y10_3m_ago=[3]
    )
    grid = rows(
        dashboard.season_what_if(regime),
        "ff_move_bp",
        "y10_move_bp",
        "next_season",
        "changes",
    )
    assert len(grid) == 25 and set(grid) >= {
        (0, 0, "summer", False),
        (-25, 0, "summer", False),
        (0, 25, "spring", True),
        (0, -25, "autumn", True),
        (-50, 0, "winter", True),
    }


def test_transition_counts_and_forecast_probabilities(monthly):
    regime = monthly(
        season=["spring", "spring", "winter", "spring"],
        stance=["normal", "normal", "normal", "reduce"],
    )
    assert rows(
        cycles.count_transitions(regime), "from_state", "to_state", "direction", "n"
    ) == [
        ("normal", "normal", "stay", 2),
        ("normal", "reduce", "switch", 1),
        ("spring", "spring", "stay", 1),
        ("spring", "winter", "backward", 1),
        ("winter", "spring", "forward", 1),
    ]
    forecast = state_outlook(regime).filter("probability > 0 and months_ahead <= 6")
    assert rows(forecast, "months_ahead", "state", "probability") == [
        *[(1, "reduce", 1), (1, "spring", 0.5), (1, "winter", 0.5)],
        *[(6, "reduce", 1), (6, "spring", 43 / 64), (6, "winter", 21 / 64)],
    ]


def test_label_comparison_is_case_sensitive_and_null_safe(monthly, frame):
    periods = [
        (1, "season", "spring", 0, 9),
        (2, "season", "Spring", 1, 1),
        (3, "season", None, 0, 1),
    ]
    periods += [(4, "season", "winter", 2, 0), (5, "bust", "x", 0, 2)]
    period_rows = [
        (period_id, 1, kind, label, month(start), month(end))
        for period_id, kind, label, start, end in periods
    ]
    mismatches = find_label_mismatches(
        monthly(season=[None, "spring", "spring"]),
        frame(SCHEMAS["marked_periods"], period_rows),
    )
    expected = [(1, month(0), None), (2, month(1), "spring"), (3, month(1), "spring")]
    assert rows(mismatches, "period_id", "month", "actual") == expected


def test_drawdown_metrics_and_episode_entries(monthly, frame):
    closes = [100, 90, 80, 70, 50, 60, 75, 100, 88]
    stances = [
        "normal",
        "reduce",
        "restore",
        "reduce",
        "reduce",
        "reduce",
        "restore",
        "normal",
        "normal",
    ]
    regime = monthly(
        spx=closes,
        stance=stances,
        f_t2=[True] * 9,
        f_t4=[n > 1 for n in range(9)],
        baa=[1] * 8 + [3],
    )
    prices = regime.selectExpr(
        "economy_id", "'GSPC' as series_id", "month as observation_date", "spx as value"
    )
    drawdowns = markets.find_drawdowns(prices)
    assert rows(
        drawdowns, "peak_date", "trough_date", "recovery_date", "drawdown_pct"
    ) == [
        (month(0), month(4), month(7), -50),
        (month(7), month(8), None, -12),
    ]
    protection = [
        row[4:] for row in rows(markets.decline_protection(drawdowns, regime))
    ]
    assert_same_rows(
        protection,
        [(5, 3, 2, month(1), month(6), 1, 2, -10.0, 50.0), (2, 0, 0, *[None] * 6)],
    )
    timing = markets.spread_peak_timing(drawdowns, regime)
    assert rows(timing, "offset_months", "within_three") == [(0, True), (4, False)]

    busts = frame(SCHEMAS["marked_periods"], [(1, 1, "bust", None, month(5), month(8))])
    entries = rows(
        cycles.summarize_episode_entries(regime, busts),
        "months",
        "entry_flags",
        "months_since_exit",
        "in_bust",
    )
    assert entries == [(1, "T2", None, False), (3, "T2+T4", 1, True)]


def test_lower_threshold_scenario_versus_default(monthly, frame):
    panel = monthly(
        **{
            name: [value] * 7
            for name, value in {"ff": 3, "lr_ff": 2, "sloos": 1, "spx": 100}.items()
        },
        y2ff=[1, -1, -1, 1, 1, -1, 1],
        sahm=[0, 0, 1, 0, 0, 0, 0],
        claims3=[1, 1, 1, -1, 1, 1, -1],
        sma10=[100, 100, 100, 90, 100, 100, 90],
    )
    scenarios = {"eager": SignalSettings(breakdown_min=1), "usual": SignalSettings()}
    study = RobustnessStudy(
        panel,
        frame(
            SCHEMAS["scenarios"],
            [(key, *astuple(settings)) for key, settings in scenarios.items()],
        ),
    )
    assert rows(
        study.episodes(), "scenario", "start_month", "months", "versus_default"
    ) == [
        ("eager", month(1), 2, "shifted"),
        ("eager", month(5), 1, "new"),
        ("usual", month(2), 1, "same"),
    ]
    assert rows(study.label_changes().filter("n_changed > 0")) == [
        ("eager", "stance", 7, 3, 1, 3 / 7)
    ]
    shock = frame(
        SCHEMAS["marked_periods"], [(1, 1, "shock", None, month(5), month(6))]
    )
    assert rows(study.sweep(shock)) == [
        ("eager", 1, 2, 3, 0, 0, 1, 1),
        ("usual", 1, 1, 1, 0, 0, 1, 0),
    ]


def test_returns_by_state(monthly):
    returns = markets.compute_returns_by_state(
        monthly(spx=[100, 150, 75, 0, 10], stance=["normal"] * 5)
    )
    assert_same_rows(
        rows(returns), [("stance", "normal", 1, 3, -100 / 3, -50.0, -100.0, 2 / 3)]
    )


def test_recession_lead_time_only_counts_flags_in_lookback_window(monthly):
    regime = monthly(
        rec=[0] * 30 + [1] * 6, f_s1=[n in (5, 6, 33, 34) for n in range(36)]
    )
    lead_times = cycles.compute_recession_lead_times(regime).filter(
        "flag_key in ('S1', 'S2')"
    )
    assert rows(lead_times) == [("S1", 1, 1, 24, 4, 2), ("S2", 1, 0, None, 0, 0)]


def test_fetch_target_tie_breaking(answer):
    entries = [
        make_series_entry("series", 5, "A", "weekly"),
        make_series_entry("series", 6, "B", "monthly"),
        make_series_entry("derived", 2, "LATE", "weekly", inputs=["A", "B", None]),
        make_series_entry("derived", 1, "EARLY", "weekly", inputs=["B", "C"]),
        make_series_entry("context", 0, "C", "daily"),
        make_series_entry("context", 1, "a", "Daily"),
        make_series_entry("equities", 0, "A", symbol="^A"),
    ]
    assert answer("fetch_targets", series_entries=entries) == [
        ("equities", "A", "daily", "equities", "^A", "default"),
        ("statistics", "A", "weekly", "series", None, None),
        ("statistics", "B", "weekly", "derived:EARLY", None, None),
        ("statistics", "C", "daily", "context", None, None),
    ]


def test_record_level_quality_checks(answer):
    records = [
        record("A", "2026-01-10", "1.5"),
        record("A", "2026-01-10", "1.50", realtime_end="2026-01-09"),
        record("A", "2026-01-11", "."),
        record("A", "2026-01-11", ".", SECOND_FETCH),
        record("A", "", None),
    ]
    assert [
        row[1:] for row in answer("check_required_values", raw_observations=records)
    ] == [
        ("obs_date", "unreadable", 1, FIRST_FETCH, FIRST_FETCH),
        ("obs_value", "missing_marker", 2, FIRST_FETCH, SECOND_FETCH),
        ("obs_value", "null", 1, FIRST_FETCH, FIRST_FETCH),
    ]
    assert answer("check_repeated_keys", raw_observations=records) == [
        ("A", FIRST_FETCH, "2026-01-10", 2, 2, True)
    ]
    assert [
        row[2:] for row in answer("check_date_order", raw_observations=records)
    ] == [
        (date(2026, 1, 10), "validity_reversed", 1),
        (date(2026, 1, 11), "after_fetch", 1),
    ]


def test_series_level_quality_checks(answer):
    values = {month(0): 1, month(1): ".", month(3): 1, month(5): 1}
    records = [record("A", obs_date, value) for obs_date, value in values.items()]
    records += [
        record("a", RUN_DATE, 1),
        record("a", "2026-07-03", 1),
        record("a", "2027-01-01", "."),
    ]
    entries = [
        make_series_entry("series", 0, "A", "daily ", freq="M", pillar=""),
        make_series_entry("series", 1, "B", pillar="Growth"),
    ]
    tables = {"raw_observations": records, "series_entries": entries}
    assert answer("check_orphan_series", **tables) == [
        ("a", 2, RUN_DATE, date(2026, 7, 3))
    ]
    assert answer("check_future_observations", **tables) == [("a", date(2026, 7, 3), 1)]
    assert answer("check_month_gaps", **tables) == [("A", month(0), month(5), 3, 6, 2)]
    invalid_values = [row[2:] for row in answer("check_accepted_values", **tables)]
    assert invalid_values == [("A", "ingest", "daily "), ("B", "pillar", "Growth")]


def test_refetches_with_changed_units(answer):
    records = [record("A", "2024-02-01", 1), record("A", "2026-01-01", 1)]
    records += [
        record("A", "2026-01-01", 1000, ingested_at)
        for ingested_at in (SECOND_FETCH, THIRD_FETCH)
    ]
    metadata = [
        {
            "economy_id": 1,
            "series_id": "A",
            "ingested_at": ingested_at,
            "payload": make_series_metadata("A", units=units),
        }
        for ingested_at, units in [
            (FIRST_FETCH, "Billions"),
            (SECOND_FETCH, "Millions"),
        ]
    ]
    mixed_units = answer(
        "check_mixed_units", raw_observations=records, series_metadata=metadata
    )
    assert [row[1:4] for row in mixed_units] == [
        ("Billions", 1, date(2024, 2, 1)),
        ("Millions", 1, date(2026, 1, 1)),
    ]
    assert answer("revision_age_profile", raw_observations=records) == [
        (2, 1, 1, 1, 1, False),
        (5, 1, 0, 0, 0, False),
    ]
    assert answer("fetch_change_rates", raw_observations=records) == [
        ("A", 3, 1, 4, 2, 1, SECOND_FETCH)
    ]


def test_published_spread(answer):
    series = {
        "DGS10": [0.3, 4, 4, 4],
        "DFF": [0.1, 1, 1, "."],
        "T10YFF": [0.2, 3.5, 2.5, 9],
    }
    records = [
        record(series_id, month(n), value)
        for series_id, values in series.items()
        for n, value in enumerate(values)
    ]
    assert answer("published_spread_check", raw_observations=records) == [
        (3, 1, 1 / 3, 0.5, month(1))
    ]


def test_spread_conventions_differ_in_weekend_handling(answer):
    friday = date(2020, 1, 3)
    saturday = date(2020, 1, 4)
    monday = date(2020, 2, 3)
    series = {
        "DFF": {friday: 1, saturday: 4, monday: 1, month(2): 1},
        "DGS10": {friday: 2, monday: 3, month(2): 3},
        "T10YFF": {friday: 1, monday: 2.5},
    }
    records = [
        record(series_id, obs_date, value)
        for series_id, values in series.items()
        for obs_date, value in values.items()
    ]
    assert answer("compare_spread_conventions", raw_observations=records) == [
        ("business_day", 2, 0.25, 0.5, 0),
        ("mean_7day", 2, 1.0, 1.5, 1),
    ]


def test_month_end_rate_cut_changes_season(frame):
    baseline_rows = [
        (1, month(offset), 2.0, 4.0, 2.0 + 0.05 * offset, 4.125) for offset in range(6)
    ]
    levels = frame(
        "economy_id bigint, month date, ff double, y10 double, ff_end double, y10_end double",
        [
            *baseline_rows,
            (1, month(6), 3.0, 4.0, 1.0, 4.125),
            (2, month(0), None, None, None, None),
        ],
    )
    assert rows(conventions.compare_mean_to_month_end(levels)) == [
        (1, 7, 0.15, 2.0, 0.125, 2, 1),
        (2, 1, None, None, None, 0, 0),
    ]


def test_composite_requires_all_five_scores_and_keeps_unmatched_months(frame):
    peak = date(2020, 7, 31)
    trough = date(2020, 9, 15)
    drawdowns = frame(
        "economy_id bigint, series_id string, peak_date date, trough_date date",
        [(1, "GSPC", peak, trough), (1, "OTHER", peak, trough)],
    )
    indicators = ("ff12", "spr", "y1012", "baa12", "usd12", "baa")
    scores_by_month = {
        month(0): (2, 2, 2, 0, -2, 2),
        month(6): (-2, -2, -2, -2, 0, None),
        month(8): (2, None, 2, 2, 2, 2),
    }
    monitor_scores = frame(
        "economy_id bigint, month date, indicator string, score int",
        [
            (1, month_start, *pair)
            for month_start, scores in scores_by_month.items()
            for pair in zip(indicators, scores, strict=True)
        ],
    )
    assert rows(
        markets.compute_composite_at_turning_points(drawdowns, monitor_scores),
        "month",
        "moment",
        "n_scores",
        "composite",
    ) == [
        (month(0), "before_peak", 5, 4),
        (month(6), "peak", 5, -8),
        (month(8), "trough", 4, None),
        (month(14), "after_trough", 0, None),
    ]
