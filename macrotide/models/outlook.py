"""Markov chain forecasts for each cycle, estimated from each economy's own monthly transitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.studies.cycles import (
    get_cycle_states,
    get_monthly_transitions,
    get_state_index,
)
from macrotide.vocabulary import ECONOMY_KEYS

HORIZONS = (1, 6, 12, 60)
_STATES = range(4)


def state_outlook(regime: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Forecast the probability of each state at each horizon, in months after the latest month.

    States with no observed outgoing transitions are treated as absorbing. Each chain's 4 x 4 transition matrix is
    stored in a single row, so any horizon is computed with an array ``aggregate`` and needs no additional shuffle.
    """
    transitions = (
        get_monthly_transitions(regime)
        .groupBy(*ECONOMY_KEYS, "cycle", "from_state", "to_state", "is_latest")
        .agg(*alias_columns(n="count(*)"))
        .withColumns(
            {
                "origin": get_state_index("from_state"),
                "target": get_state_index("to_state"),
            }
        )
    )
    count_matrices = transitions.groupBy(*ECONOMY_KEYS, "cycle").agg(
        *alias_columns(
            counts=_state_array_sql(
                lambda i: _state_array_sql(
                    lambda j: f"sum(if(origin = {i} and target = {j}, n, 0))"
                )
            ),
            latest="max(case when is_latest then origin end)",
        )
    )
    chains = derive_columns(
        count_matrices.filter("latest is not null"),
        matrix=_state_array_sql(_transition_row_sql),
    )

    initial_sql = _state_array_sql(lambda i: f"double(latest = {i})")
    step_sql = _state_array_sql(
        lambda j: " + ".join(f"chance[{i}] * matrix[{i}][{j}]" for i in _STATES)
    )
    forecasts = derive_columns(
        chains.withColumn("months_ahead", F.explode(F.lit(list(horizons)))),
        state=get_cycle_states(),
        probability=f"aggregate(array_repeat(0, months_ahead), {initial_sql}, (chance, tick) -> {step_sql})",
    )
    return forecasts.select(
        *ECONOMY_KEYS,
        "cycle",
        "months_ahead",
        F.inline(F.arrays_zip("state", "probability")),
    )


def _state_array_sql(element_sql: Callable[[int], str]) -> str:
    """Build a SQL array expression with one element per cycle state."""
    return f"array({', '.join(map(element_sql, _STATES))})"


def _transition_row_sql(i: int) -> str:
    row_total = " + ".join(f"counts[{i}][{j}]" for j in _STATES)
    return _state_array_sql(
        lambda j: f"coalesce(try_divide(counts[{i}][{j}], {row_total}), {int(i == j)})"
    )
