"""Derived series computed from inputs that are published on different calendars.

Inputs are aligned as of each date: each uses its latest value on or before that date, with no staleness limit.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.functions.numeric import round_float_noise
from macrotide.operators.alignment import TERMS_PER_PASS, sum_aligned
from macrotide.operators.reshaping import pivot_series, stack_columns, union_all
from macrotide.operators.selection import JoinPrefilter
from macrotide.operators.sequences import forward_fill, ordered_window
from macrotide.operators.versions import keep_first
from macrotide.plans.facts import known_values
from macrotide.plans.staging import repartition_by_series, stage_values
from macrotide.session import compute_num_tasks
from macrotide.vocabulary import ECONOMY_KEYS, SERIES_KEYS

# Input weights for each built-in liquidity series. No unit conversion is applied.
LIQUIDITY_FORMULAS = {
    "NET_LIQUIDITY": {"WALCL": 1, "RRPONTSYD": -1, "WTREGEN": -1},
    "WORLD_DOLLAR": {"BOGMBASE": 1, "WMTSECL1": 1},
}

_FORMULA_PATTERN = r"\A\w++(?: [+-] \w++)*+\z"
_INPUT_KEY = (*ECONOMY_KEYS, "input_id")
# Size tasks by row count: values compress so well that sizing by shuffle bytes would put many millions in each task.
_VALUES_PER_TASK = 500_000


def compute_linear_combinations(
    observations: DataFrame,
    formulas: Mapping[str, Mapping[str, float]] = LIQUIDITY_FORMULAS,
    keys: Sequence[str] = ECONOMY_KEYS,
) -> DataFrame:
    """Compute a fixed set of weighted sums on a shared calendar of all dates on which any input has a value.

    Each sum starts on the first date by which all of its own inputs have had a value.
    """
    series_ids = dict.fromkeys(
        series_id for weights in formulas.values() for series_id in weights
    )
    column_by_series = {
        series_id: f"input_{position}" for position, series_id in enumerate(series_ids)
    }
    pivoted = pivot_series(
        observations,
        keys,
        {column: series_id for series_id, column in column_by_series.items()},
    )
    window = ordered_window(keys, "observation_date")
    aligned = derive_columns(
        pivoted,
        {column: forward_fill(column, window) for column in column_by_series.values()},
    )
    weighted_sums = {
        name: reduce(
            add,
            (
                F.col(column_by_series[series_id]) * weight
                for series_id, weight in weights.items()
            ),
        )
        for name, weights in formulas.items()
    }
    unpivoted = stack_columns(
        aligned, [*keys, "observation_date"], "series_id", "value", weighted_sums
    )
    return unpivoted.filter("value is not null").select(
        *keys, "series_id", "observation_date", "value"
    )


def select_formula_inputs(raw: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the current non-null values of every series referenced by a formula."""

    def repartition_and_stage(records: DataFrame) -> DataFrame:
        return stage_values(
            repartition_by_series(
                records,
                compute_num_tasks(raw.sparkSession, records.count(), _VALUES_PER_TASK),
            )
        )

    referenced_series = _parse_terms(entries).select(
        *ECONOMY_KEYS, *alias_columns(series_id="input_id")
    )
    return known_values(
        JoinPrefilter(referenced_series, SERIES_KEYS).reduced(
            raw, repartition_and_stage
        )
    )


def formula_series(values: DataFrame, entries: DataFrame) -> DataFrame:
    """Evaluate each configured sum or difference over non-null ``values``, on the calendar of its own inputs.

    Formulas are grouped by the number of passes they need, which is logarithmic in their term count,
    so a long formula adds no passes to short ones. Eagerly counts ``values`` to size the tasks.
    """
    terms = _parse_terms(entries)
    inputs = _rename_to_input_id(values)
    row_counts = (
        terms.join(inputs.groupBy(*_INPUT_KEY).count(), list(_INPUT_KEY))
        .groupBy("passes")
        .sum("count")
        .collect()
    )
    tasks_by_passes = {
        passes: compute_num_tasks(values.sparkSession, n_rows, _VALUES_PER_TASK)
        for passes, n_rows in row_counts or [(1, 0)]
    }
    repartitioned = inputs.repartition(sum(tasks_by_passes.values()), *_INPUT_KEY)
    signed_values = derive_columns(
        repartitioned.join(terms, list(_INPUT_KEY)), value="sign * value"
    )
    sums = (
        sum_aligned(
            signed_values.filter(f"passes = {passes}"),
            SERIES_KEYS,
            "observation_date",
            passes,
            tasks_by_passes[passes],
        )
        for passes in sorted(tasks_by_passes)
    )
    return derive_columns(union_all(sums), value=round_float_noise("value"))


def formula_problems(values: DataFrame, entries: DataFrame) -> DataFrame:
    """Report formulas that produce no rows, due to an ``invalid_formula`` or an input with ``no_data``."""
    invalid_formulas = _select_formulas(entries).filter("not is_valid")
    missing_inputs = _parse_terms(entries).join(
        _rename_to_input_id(values).select(*_INPUT_KEY).distinct(),
        list(_INPUT_KEY),
        "left_anti",
    )
    return invalid_formulas.select(
        *SERIES_KEYS, *alias_columns(problem="'invalid_formula'", detail="formula")
    ).unionByName(
        missing_inputs.select(
            *SERIES_KEYS, *alias_columns(problem="'no_data'", detail="input_id")
        ).distinct()
    )


def _select_formulas(entries: DataFrame) -> DataFrame:
    """Return the first derived entry per series, marked valid if its formula only adds and subtracts series ids."""
    first_entries = keep_first(
        entries.filter("list_name = 'derived'"), SERIES_KEYS, ["list_pos"]
    )
    is_valid = F.isnotnull("formula") & F.col("formula").rlike(_FORMULA_PATTERN)
    return first_entries.select(*SERIES_KEYS, "formula", is_valid.alias("is_valid"))


def _parse_terms(entries: DataFrame) -> DataFrame:
    """Explode valid formulas into one row per term, with its ``input_id`` and ``sign``. Repeated ids are kept."""
    signed_terms = F.regexp_extract_all(
        F.expr("'+ ' || formula"), F.lit(r"[+-] \w+"), 0
    )
    formulas = derive_columns(
        _select_formulas(entries).filter("is_valid"), n_terms=F.size(signed_terms)
    )
    return derive_columns(
        formulas.select(
            *SERIES_KEYS,
            "n_terms",
            F.posexplode(signed_terms).alias("position", "term"),
        ),
        input_id="substr(term, 3)",
        sign="if(startswith(term, '+'), 1, -1)",
        passes=f"greatest(ceil(log({TERMS_PER_PASS}, n_terms - 0.5)), 1)",
    )


def _rename_to_input_id(values: DataFrame) -> DataFrame:
    return values.withColumnRenamed("series_id", "input_id")
