"""Tests for staging, derived series and yield curves against hand-computed results."""

from datetime import date

from macrotide.plans.curves import TENORS
from macrotide.plans.derived import (
    select_formula_inputs,
    formula_problems,
    formula_series,
)
from macrotide.plans.warehouse import Warehouse
from tests.inputs import SECOND_FETCH, make_price_bar, make_series_entry, record
from tests.support import column, month, rows


def january_date(day: int) -> date:
    return date(2020, 1, day)


def test_newer_missing_value_overrides_a_statistic_but_not_a_price(inputs):
    records = [record("A", month(n), n) for n in range(3)]
    records += [
        record("A", month(1), 1.5, SECOND_FETCH),
        record("A", month(2), ".", SECOND_FETCH),
    ]
    bars = [
        make_price_bar(month(0), 19041.8203125),
        make_price_bar(month(0), float("nan"), SECOND_FETCH),
    ]
    warehouse = Warehouse(inputs(raw_observations=records, price_bars=bars))
    assert column(warehouse.stage_observations, "value", "observation_date") == [
        0,
        1.5,
        None,
    ]
    assert column(warehouse.observation_facts, "value", "observation_date") == [0, 1.5]
    assert rows(warehouse.stage_prices, "value") == [(19041.820312,)]


def test_liquidity_series_share_a_calendar_and_configured_formulas_do_not(inputs):
    observations = [
        ("WALCL", 1, 100),
        ("WALCL", 8, 110),
        ("RRPONTSYD", 2, 10),
        ("WTREGEN", 1, 5),
        ("BOGMBASE", 3, 50),
        ("WMTSECL1", 1, 7),
    ]
    formulas = {
        "NET": "WALCL - RRPONTSYD - WTREGEN",
        "RATIO": "WALCL / WTREGEN",
        "STARVED": "WALCL + NET",
    }
    tables = inputs(
        raw_observations=[
            record(series_id, january_date(day), value)
            for series_id, day, value in observations
        ],
        series_entries=[
            make_series_entry("derived", n, name, formula=formula)
            for n, (name, formula) in enumerate(formulas.items())
        ],
    )
    warehouse = Warehouse(tables)
    assert rows(warehouse.derived_series, "series_id", "observation_date", "value") == [
        ("NET_LIQUIDITY", january_date(2), 85),
        ("NET_LIQUIDITY", january_date(3), 85),
        ("NET_LIQUIDITY", january_date(8), 95),
        ("WORLD_DOLLAR", january_date(3), 57),
        ("WORLD_DOLLAR", january_date(8), 57),
    ]
    formula_args = (
        select_formula_inputs(tables["raw_observations"], tables["series_entries"]),
        tables["series_entries"],
    )
    assert rows(formula_series(*formula_args)) == [
        (1, "NET", january_date(2), 85),
        (1, "NET", january_date(8), 95),
    ]
    assert rows(formula_problems(*formula_args)) == [
        (1, "RATIO", "invalid_formula", "WALCL / WTREGEN"),
        (1, "STARVED", "no_data", "NET"),
    ]


def test_curve_snapshots_fall_back_to_the_last_complete_day(inputs):
    series_ids = [tenor.series_id for tenor in TENORS.values()]
    records = [
        record(series_id, day, 1)
        for series_id in series_ids
        for day in ("2020-02-28", "2020-03-02", "2020-08-31")
    ]
    records += [record(series_id, "2020-09-01", 1) for series_id in series_ids[1:]]
    curve_df = Warehouse(inputs(raw_observations=records)).yield_curve
    snapshots = rows(curve_df, "snapshot", "snapshot_date")
    assert (
        snapshots == [("m6", date(2020, 2, 28))] * 6 + [("now", date(2020, 8, 31))] * 6
    )
