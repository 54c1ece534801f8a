"""Time-series analysis of regime labels: state transitions, whipsaws and recession lead times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.functions.months import month_index, month_diff
from macrotide.operators.alignment import interval_join
from macrotide.operators.reshaping import stack_columns
from macrotide.operators.sequences import ordered_window, mark_runs
from macrotide.plans.episodes import stance_episodes
from macrotide.plans.signals import format_active_flags
from macrotide.session import materialize
from macrotide.vocabulary import (
    BREAKDOWN_FLAGS,
    CYCLES,
    ECONOMY_KEYS,
    VULNERABILITY_FLAGS,
    flag_column,
)

# A flag counts as a warning if it is active within this many months before or after a recession starts.
WARNING_MONTHS_BEFORE = 24
WARNING_MONTHS_AFTER = 3

# Direction labels, indexed by the number of steps (0 to 3) a transition moves forward in the cycle.
_DIRECTIONS = ("stay", "forward", "diagonal", "backward")


def get_monthly_transitions(regime: DataFrame) -> DataFrame:
    """Return one row per month and cycle with ``from_state``, the next month's ``to_state`` and ``is_latest``."""
    window = ordered_window(ECONOMY_KEYS)
    state_pairs = derive_columns(
        regime,
        {
            cycle: F.struct(
                *alias_columns(from_state=cycle, to_state=F.lead(cycle).over(window))
            )
            for cycle in CYCLES
        },
        is_latest=F.isnull(F.lead("month").over(window)),
    )
    transitions = stack_columns(
        state_pairs, [*ECONOMY_KEYS, "is_latest"], "cycle", "move", list(CYCLES)
    )
    return transitions.select(*ECONOMY_KEYS, "cycle", "move.*", "is_latest")


def count_transitions(regime: DataFrame) -> DataFrame:
    """Count transitions between each pair of states and label their direction relative to the expected order."""
    counts = (
        get_monthly_transitions(regime)
        .dropna(subset=["from_state", "to_state"])
        .groupBy(*ECONOMY_KEYS, "cycle", "from_state", "to_state")
        .agg(*alias_columns(n="count(*)"))
    )
    steps = F.pmod(
        get_state_index("to_state") - get_state_index("from_state"),
        F.lit(len(_DIRECTIONS)),
    )
    cyclic_direction = F.get(F.lit(list(_DIRECTIONS)), steps)
    direction = F.when(
        F.expr("cycle = 'stance' and from_state <> to_state"), "switch"
    ).otherwise(cyclic_direction)
    return counts.select(
        *ECONOMY_KEYS,
        "cycle",
        "from_state",
        "to_state",
        *alias_columns(direction=direction),
        "n",
    )


def get_cycle_states() -> Column:
    """Return the ordered array of states for the row's ``cycle``."""
    return F.coalesce(
        *(
            F.when(F.col("cycle") == cycle, F.lit(list(states)))
            for cycle, states in CYCLES.items()
        )
    )


def get_state_index(state_col: str) -> Column:
    """Return the zero-based index of a state within the row's ``cycle``."""
    return (F.array_position(get_cycle_states(), F.col(state_col)) - 1).cast("int")


def find_state_runs(regime: DataFrame) -> DataFrame:
    """Return each run of consecutive months in the same season, phase or stance, for use in timeline charts."""
    keys = [*ECONOMY_KEYS, "cycle"]
    labels = stack_columns(
        regime, [*ECONOMY_KEYS, "month"], "cycle", "state", list(CYCLES)
    )
    return (
        mark_runs(labels, "state", ordered_window(keys))
        .filter("state is not null")
        .groupBy(
            *keys,
            *alias_columns(start_month="run_start"),
            "state",
            *alias_columns(previous_state="state_before_run"),
        )
        .agg(*alias_columns(end_month="max(month)", months="count(*)"))
    )


def summarize_episode_entries(regime: DataFrame, periods: DataFrame) -> DataFrame:
    """Return each episode's breakdown flags at entry, months since the previous exit and whether it overlaps a bust."""
    with_entry_flags = stance_episodes(
        regime, entry_flags=F.min_by(format_active_flags(BREAKDOWN_FLAGS, "+"), "month")
    )
    with_previous_exit = derive_columns(
        with_entry_flags,
        previous_exit=F.lag("exit_month").over(
            ordered_window(ECONOMY_KEYS, "start_month")
        ),
    )
    episodes = materialize(with_previous_exit, "episodes")

    episode_keys = [*ECONOMY_KEYS, "start_month"]
    month_offsets = episodes.select(
        *episode_keys, *alias_columns(step="explode(sequence(0, int(months) - 1))")
    )
    episode_months = derive_columns(
        month_offsets, month="add_months(start_month, step)"
    )
    busts = periods.filter("period_kind = 'bust'").select(
        *ECONOMY_KEYS, *alias_columns(bust_start="start_month"), "end_month"
    )
    bust_months = interval_join(
        episode_months, busts, ECONOMY_KEYS, "month", "bust_start", "end_month"
    )
    return episodes.join(
        bust_months.select(*episode_keys, *alias_columns(in_bust="true")).distinct(),
        episode_keys,
        "left",
    ).select(
        *episode_keys,
        "months",
        "spx_change_pct",
        "entry_flags",
        *alias_columns(
            months_since_exit=month_diff("previous_exit", "start_month"),
            in_bust="in_bust is true",
        ),
    )


def compute_recession_lead_times(regime: DataFrame) -> DataFrame:
    """Compute each flag's recession hit count, median lead time and false-positive months across all economies.

    A lead time is one of 28 integers, so the exact median only needs a histogram of that size.
    """
    flag_columns = {
        flag: flag_column(flag) for flag in (*VULNERABILITY_FLAGS, *BREAKDOWN_FLAGS)
    }
    window = ordered_window(ECONOMY_KEYS)
    with_starts = derive_columns(
        regime,
        clock=month_index("month"),
        is_start=(F.col("rec") == 1) & (F.lag("rec").over(window) == 0),
    )
    warning_window = window.rowsBetween(-WARNING_MONTHS_BEFORE, WARNING_MONTHS_AFTER)
    first_warnings = {
        flag: F.min(F.when(F.col(column), F.col("clock"))).over(warning_window)
        for flag, column in flag_columns.items()
    }
    with_lead_times = derive_columns(
        with_starts,
        {
            f"lead_{flag}": F.when(F.col("is_start"), F.col("clock") - first_warning)
            for flag, first_warning in first_warnings.items()
        },
        near_start=F.max("is_start").over(
            window.rowsBetween(-WARNING_MONTHS_AFTER, WARNING_MONTHS_BEFORE)
        ),
    )
    agg_exprs = {
        flag: f"""struct(count_if(is_start) as n_starts,
                         count(lead_{flag}) as n_hit,
                         median(lead_{flag}) as median_lead,
                         count_if({column}) as n_months_on,
                         count_if({column} and near_start is not true) as n_months_false)"""
        for flag, column in flag_columns.items()
    }
    by_flag = stack_columns(
        with_lead_times.agg(*alias_columns(agg_exprs)),
        [],
        "flag_key",
        "record",
        list(flag_columns),
    )
    return by_flag.select("flag_key", "record.*")
