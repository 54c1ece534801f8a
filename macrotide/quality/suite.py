"""Data quality tests that gate publishing.

A failure blocks the export for its economy; a failure in the shared rule tables blocks all exports. The *blocking*
tests are those listed in the test report. The additional required-column and accepted-value tests stop the
scheduled refresh and mart maintenance; share price and backfill runs only report them.
"""

from collections.abc import Iterable, Iterator
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.operators.assertions import (
    has_null,
    has_unaccepted_value,
    find_invalid_transitions,
    find_missing_months,
    find_orphans,
    find_duplicate_keys,
)
from macrotide.operators.reshaping import tag_matches, union_all
from macrotide.operators.sequences import ordered_window
from macrotide.plans.curves import SNAPSHOT_MONTHS
from macrotide.plans.rules import RULE_FIELDS, broadcast_rules
from macrotide.plans.warehouse import Warehouse
from macrotide.vocabulary import (
    CATALOG_LISTS,
    CYCLES,
    ECONOMY_KEYS,
    INDICATORS,
    PILLARS,
    SERIES_KEYS,
)

BLOCKING_TESTS = (
    "series_unique",
    "pillar_accepted",
    "facts_known_series",
    "no_future",
    "labels_known",
    "grain",
    "month_spine",
    "restore_order",
    "cap_above_line",
)

RULE_TEST = "rule_accepted"

# Common schema for failing rows: output column -> (data type, candidate source columns).
_FAILURE_COLUMNS = {
    "item": ("string", ("series_id", "indicator", "key")),
    "item_date": (
        "date",
        ("observation_date", "month", "start_month", "snapshot_date", "max_date"),
    ),
    "n_copies": ("bigint", ("n_rows",)),
    "value": ("double", ("value", "cap")),
    "detail": ("string", ("detail",)),
}

_UNIQUE_KEY_TESTS = {
    "series_dimension": ("series_unique", SERIES_KEYS),
    "regime": ("grain", (*ECONOMY_KEYS, "month")),
    "indicator_monitor": ("grain", (*ECONOMY_KEYS, "month", "indicator")),
    "stance_episodes": ("grain", (*ECONOMY_KEYS, "start_month")),
    **{name: ("key_unique", ("key",)) for name in RULE_FIELDS},
}

_NOT_NULL_COLUMNS = {
    "observations": ("series_id", "observation_date"),
    "series_dimension": ("series_id",),
    "observation_facts": ("series_id", "observation_date", "value"),
    "regime": ("month", "stance", "n_s", "n_t", "n_h"),
    "yield_curve": ("snapshot", "snapshot_date", "tenor_years", "yield"),
    "indicator_monitor": ("month", "indicator", "value"),
    "monitor_caps": ("range_key", "cap"),
    "stance_episodes": ("start_month", "months"),
    **{name: ("key",) for name in RULE_FIELDS},
}

_ACCEPTED_VALUES = {
    "series_dimension": {"role": (*CATALOG_LISTS, "component")},
    "regime": CYCLES,
    "yield_curve": {"snapshot": tuple(SNAPSHOT_MONTHS)},
    "indicator_monitor": {"score": (-2, 0, 2)},
    "monitor_caps": {"range_key": ("all", "since2000", "last10y")},
    **{f"{cycle}s": {"key": states} for cycle, states in CYCLES.items()},
    "flags": {"stage": ("vulnerability", "breakdown", "recovery")},
    "indicators": {
        "monitor_group": ("core_five", "added"),
        "score_rule": ("le", "ge", "band"),
    },
}

# Additional row-level tests per table: test name -> (failure condition, column reported as the detail).
_ROW_TESTS = {
    "series_dimension": {"pillar_accepted": (f"pillar not in {PILLARS}", "pillar")},
    "monitor_caps": {"cap_above_line": ("cap < max_ref", "range_key")},
}


def failures_in(
    warehouse: Warehouse, table: str, run_date: date, skip_row_tests: bool = False
) -> DataFrame:
    """Return the failing rows from all tests on a table. Failures in a shared rule table have a null economy.

    Row-level tests share a single scan, which can be skipped if they are already known to pass.
    """
    df = warehouse.table(table)
    if table == "observation_facts":
        return _to_failure_schema(
            _find_fact_failures(df, warehouse.series_dimension, run_date), table
        )
    tagged_df = tag_matches(
        df.limit(0) if skip_row_tests else df, "test_name", _row_test_conditions(table)
    )
    row_tests = _ROW_TESTS.get(table, {})
    details = (
        F.when(F.col("test_name") == test, F.col(detail_col))
        for test, (_, detail_col) in row_tests.items()
    )
    failure_dfs = [
        derive_columns(
            tagged_df, detail=F.coalesce(*details, F.to_json(F.struct(*df.columns)))
        )
    ]
    failure_dfs += [
        derive_columns(failure_df, test_name=F.lit(test))
        for test, failure_df in _table_tests(warehouse, table, run_date)
    ]
    return union_all(
        _to_failure_schema(failure_df, table) for failure_df in failure_dfs
    )


def is_invalid_row(table: str) -> Column:
    """Return a condition that is true for rows failing any of the table's row-level tests."""
    return reduce(or_, _row_test_conditions(table).values())


def filter_blocking_failures(failures: DataFrame) -> DataFrame:
    """Keep only failures from the blocking tests and the rule tables' accepted-value test."""
    return failures.filter(F.col("test_name").isin(*BLOCKING_TESTS, RULE_TEST))


def flag_valid_economies(economies: DataFrame, failures: DataFrame) -> DataFrame:
    """Add ``is_sound``, which is true when neither the economy nor the shared rule tables have failures."""
    rules_valid = failures.filter("economy_id is null").isEmpty()
    failed_economies = derive_columns(
        failures.select(*ECONOMY_KEYS).distinct(), is_sound="false"
    )
    return derive_columns(
        economies.join(failed_economies, list(ECONOMY_KEYS), "left"),
        is_sound=F.coalesce("is_sound", F.lit(rules_valid)),
    )


def summarise_test_results(economies: DataFrame, failures: DataFrame) -> DataFrame:
    """Return the failure count and pass status for each economy and blocking test."""
    grain = [*ECONOMY_KEYS, "test_name"]
    expected_df = derive_columns(
        economies, test_name=F.explode(F.lit(list(BLOCKING_TESTS)))
    )
    counts_df = expected_df.join(
        failures.groupBy(*grain).agg(*alias_columns(n_failures="count(*)")),
        grain,
        "left",
    )
    return derive_columns(
        counts_df, n_failures="coalesce(n_failures, 0)", passed="n_failures is null"
    )


def _row_test_conditions(table: str) -> dict[str, Column]:
    tests = {"required_columns": has_null(_NOT_NULL_COLUMNS.get(table, ()))}
    if table not in RULE_FIELDS:
        tests["accepted_values"] = has_unaccepted_value(_ACCEPTED_VALUES.get(table, {}))
    return tests | {
        test: F.expr(condition)
        for test, (condition, _) in _ROW_TESTS.get(table, {}).items()
    }


def _find_fact_failures(
    facts: DataFrame, dimension: DataFrame, run_date: date
) -> DataFrame:
    """Run all tests on the fact table, by far the largest mart, in one scan and one shuffle (none if bucketed).

    A duplicate key is reported on its first row, and a series with future dates on its last row.
    """
    join_condition = " and ".join(f"d.{key} = f.{key}" for key in SERIES_KEYS)
    query = f"select *, exists (select 1 from {{dimension}} d where {join_condition}) as is_listed from {{facts}} f"
    window = ordered_window(SERIES_KEYS, "observation_date")
    annotated_df = derive_columns(
        facts.sparkSession.sql(query, facts=facts, dimension=dimension),
        n_rows=F.count("*").over(
            window.rangeBetween(Window.currentRow, Window.currentRow)
        ),
        is_first_copy=F.row_number().over(window) == F.rank().over(window),
        next_date=F.lead("observation_date").over(window),
    )
    failure_conditions = {
        "required_columns": has_null(_NOT_NULL_COLUMNS["observation_facts"]),
        "grain": "n_rows > 1 and is_first_copy",
        "facts_known_series": ~F.col("is_listed") & ~has_null(SERIES_KEYS),
        "no_future": F.isnull("next_date") & (F.col("observation_date") > run_date),
    }
    return derive_columns(
        tag_matches(annotated_df, "test_name", failure_conditions),
        n_rows="if(test_name = 'grain', n_rows, null)",
        value="if(test_name in ('grain', 'no_future'), null, value)",
        detail=F.when(
            F.col("test_name") == "required_columns",
            F.to_json(F.struct(*facts.columns)),
        ),
    )


def _table_tests(
    warehouse: Warehouse, table: str, run_date: date
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the name and failing rows of each test that is not covered by the shared row-level scan."""
    df = warehouse.table(table)
    if table in _UNIQUE_KEY_TESTS:
        test, key_cols = _UNIQUE_KEY_TESTS[table]
        yield test, find_duplicate_keys(df, key_cols)
    if table in RULE_FIELDS:
        for col_name, values in _ACCEPTED_VALUES[table].items():
            yield RULE_TEST, derive_columns(
                df.filter(has_unaccepted_value({col_name: values})), detail=col_name
            )
    if table == "regime":
        yield "labels_known", _find_unlabelled_months(df, warehouse)
        yield "month_spine", find_missing_months(df, ECONOMY_KEYS)
        invalid_transitions = find_invalid_transitions(
            df, ECONOMY_KEYS, "stance", "restore", after=["reduce", "restore"]
        )
        yield "restore_order", derive_columns(invalid_transitions, detail="previous")
    if table == "indicator_monitor":
        indicator_rules = broadcast_rules(
            warehouse.rule_table("indicators"), INDICATORS
        ).withColumnRenamed("key", "indicator")
        yield "indicator_known", find_orphans(df, indicator_rules, ["indicator"])


def _find_unlabelled_months(regime: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return months with a state that is missing from its cycle's rule table."""
    months = regime.select(*ECONOMY_KEYS, "month", *CYCLES)
    for cycle, states in CYCLES.items():
        rules = broadcast_rules(warehouse.rule_table(f"{cycle}s"), states)
        known_states = rules.selectExpr(f"key as {cycle}", f"true as {cycle}_listed")
        months = months.join(known_states, cycle, "left")
    unknown_states = (
        F.when(F.isnull(f"{cycle}_listed"), F.col(cycle)) for cycle in CYCLES
    )
    return derive_columns(months, detail=F.concat_ws(",", *unknown_states)).filter(
        "detail <> ''"
    )


def _to_failure_schema(failure_df: DataFrame, table: str) -> DataFrame:
    """Project failing rows onto the common failure schema, with nulls for columns that do not apply."""

    def cast_first_available(col_names: Iterable[str], data_type: str) -> Column:
        return next(
            (F.col(name) for name in col_names if name in failure_df.columns),
            F.lit(None),
        ).cast(data_type)

    failure_cols = {
        name: cast_first_available(sources, data_type)
        for name, (data_type, sources) in _FAILURE_COLUMNS.items()
    }
    id_cols = alias_columns(
        economy_id=cast_first_available(ECONOMY_KEYS, "bigint"),
        test_name="test_name",
        table_name=F.lit(table),
    )
    return failure_df.select(*id_cols, *alias_columns(failure_cols))
