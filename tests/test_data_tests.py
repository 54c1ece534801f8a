"""Inject a fault for each data quality test, since a valid build passes nearly all of them by construction."""

from macrotide.operators.reshaping import union_all
from macrotide.plans.warehouse import Warehouse
from macrotide.quality import suite
from macrotide.session import materialize
from tests.inputs import RUN_DATE
from tests.support import month, rows


def test_each_data_test_detects_its_fault_without_flagging_the_valid_economy(frame):
    invalid_tables = {
        "series_dimension": frame(
            "economy_id bigint, series_id string, pillar string, role string",
            [
                (1, "A", "Growth", "series"),
                (1, "A", None, "extra"),
                (2, "B", "growth", "series"),
            ],
        ),
        "observation_facts": frame(
            "economy_id bigint, series_id string, observation_date date, value double",
            [
                (1, "B", month(0), 1.0),
                (1, "B", month(0), None),
                (1, "A", month(100), 1.0),
                (2, "B", RUN_DATE, 1.0),
            ],
        ),
        "regime": frame(
            "economy_id bigint, month date, season string, phase string, stance string, n_s int, n_t int, n_h int",
            [
                (1, month(0), "spring", None, "normal", 0, 0, 0),
                (1, month(3), None, None, "restore", 0, 0, 0),
            ],
        ),
        "indicator_monitor": frame(
            "economy_id bigint, month date, indicator string, value double, score int",
            [(1, month(0), "baa", 1.0, 1)],
        ),
        "monitor_caps": frame(
            "economy_id bigint, range_key string, cap double, max_ref double",
            [(1, "all", 0.25, 0.5)],
        ),
        "stances": frame("key string", [("normal",), ("restore",)]),
        "flags": frame(
            "key string, stage string", [("S1", "vulnerability"), ("S1", "later")]
        ),
    }
    empty_rule_tables = dict.fromkeys(
        ["seasons", "phases", "indicators"], frame("key string")
    )
    warehouse = Warehouse({}, given=invalid_tables | empty_rule_tables)
    failures_df = materialize(
        union_all(
            suite.failures_in(warehouse, table, RUN_DATE) for table in invalid_tables
        ),
        "failures",
    )

    assert rows(
        failures_df.groupBy("economy_id", "table_name", "test_name").count()
    ) == [
        (None, "flags", "key_unique", 1),
        (None, "flags", "rule_accepted", 1),
        (1, "indicator_monitor", "accepted_values", 1),
        (1, "indicator_monitor", "indicator_known", 1),
        (1, "monitor_caps", "cap_above_line", 1),
        (1, "observation_facts", "facts_known_series", 2),
        (1, "observation_facts", "grain", 1),
        (1, "observation_facts", "no_future", 1),
        (1, "observation_facts", "required_columns", 1),
        (1, "regime", "labels_known", 1),
        (1, "regime", "month_spine", 2),
        (1, "regime", "restore_order", 1),
        (1, "series_dimension", "accepted_values", 1),
        (1, "series_dimension", "pillar_accepted", 1),
        (1, "series_dimension", "series_unique", 1),
    ]
    assert rows(
        suite.filter_blocking_failures(failures_df).drop("economy_id", "table_name")
    ) == [
        ("cap_above_line", None, None, None, 0.25, "all"),
        ("facts_known_series", "B", month(0), None, None, None),
        ("facts_known_series", "B", month(0), None, 1, None),
        ("grain", "B", month(0), 2, None, None),
        ("labels_known", None, month(0), None, None, "spring"),
        ("month_spine", None, month(1), None, None, None),
        ("month_spine", None, month(2), None, None, None),
        ("no_future", "A", month(100), None, None, None),
        ("pillar_accepted", "A", None, None, None, "Growth"),
        ("restore_order", None, month(3), None, None, "normal"),
        ("rule_accepted", "S1", None, None, None, "later"),
        ("series_unique", "A", None, 2, None, None),
    ]
    economies_df = frame("economy_id bigint", [(1,), (2,)])
    assert rows(suite.flag_valid_economies(economies_df, failures_df)) == [
        (1, False),
        (2, False),
    ]
    assert rows(
        suite.flag_valid_economies(
            economies_df, failures_df.filter("table_name <> 'flags'")
        )
    ) == [(1, False), (2, True)]
    summary_df = suite.summarise_test_results(economies_df, failures_df)
    assert (
        rows(summary_df, "economy_id", "passed") == [(1, False)] * 9 + [(2, True)] * 9
    )


def test_fact_can_fail_multiple_tests_and_duplicate_keys_are_reported_once(frame):
    future_fact = (1, "B", month(100), 2.0)
    tables = {
        "series_dimension": frame(
            "economy_id bigint, series_id string", [(1, "A"), (1, "A")]
        ),
        "observation_facts": frame(
            "economy_id bigint, series_id string, observation_date date, value double",
            [
                *[future_fact] * 3,
                (1, "B", month(99), 1.0),
                *[(1, "A", None, 3.0)] * 2,
                (1, None, month(0), 4.0),
            ],
        ),
    }
    failures_df = suite.failures_in(
        Warehouse({}, given=tables), "observation_facts", RUN_DATE
    )
    assert rows(failures_df, "test_name", "item", "item_date", "n_copies", "value") == [
        ("facts_known_series", "B", month(99), None, 1),
        *[("facts_known_series", "B", month(100), None, 2)] * 3,
        ("grain", "A", None, 2, None),
        ("grain", "B", month(100), 3, None),
        ("no_future", "B", month(100), None, None),
        ("required_columns", None, month(0), None, 4),
        *[("required_columns", "A", None, None, 3)] * 2,
    ]
