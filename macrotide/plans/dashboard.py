"""Dashboard front-page tables for each economy's latest month."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.functions.numeric import round_float_noise
from macrotide.operators.sequences import ordered_window, mark_runs
from macrotide.operators.versions import keep_greatest
from macrotide.plans.panel import with_settings
from macrotide.plans.rules import broadcast_rules
from macrotide.plans.signals import (
    count_flags,
    format_active_flags,
    next_stance,
    evaluate_flags,
    classify_season,
    prior_stance_columns,
)
from macrotide.settings import DEFAULT_SIGNALS, SignalSettings
from macrotide.vocabulary import CYCLES, ECONOMY_KEYS, FLAGS, flag_column

WHAT_IF_MOVES_BP = (-50, -25, 0, 25, 50)

# Each flag's indicator value minus its threshold. Not defined for the three credit phase flags.
_THRESHOLD_DISTANCES = {
    "S1": "spr",
    "S2": "ffgap",
    "S3": "sloos",
    "T2": "y2ff",
    "T3": "sahm - 0.5",
    "T4": "spxgap",
    "H2": "claims3",
    "H3": "spxgap",
}


def current_reading(
    regime: DataFrame, state_labels: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the latest season, phase and stance with their display labels and the active flags.

    ``state_labels`` maps each cycle to its rule table.
    """
    latest = keep_greatest(
        mark_runs(regime, "stance", ordered_window(ECONOMY_KEYS)),
        ECONOMY_KEYS,
        ["month"],
    )
    for cycle, states in CYCLES.items():
        labels = broadcast_rules(state_labels[cycle], states).select(
            *alias_columns({cycle: "key", f"{cycle}_label": "label"})
        )
        latest = latest.join(labels, cycle, "left")
    return latest.select(
        *ECONOMY_KEYS,
        "month",
        *(name for cycle in CYCLES for name in (cycle, f"{cycle}_label")),
        *alias_columns(
            stance_since="run_start",
            previous_stance="state_before_run",
            flags_on=format_active_flags(FLAGS, ","),
        ),
    )


def stance_gauges(
    regime: DataFrame, flag_rules: DataFrame, settings: SignalSettings = DEFAULT_SIGNALS
) -> DataFrame:
    """Return each flag's ``distance`` to its threshold in the latest month, and the stance if only that flag flipped.

    ``settings`` must match those used to build the mart. The mart masks recovery flags, so all flags are re-evaluated.
    """
    latest = keep_greatest(
        derive_columns(regime, prior_stance_columns(settings)), ECONOMY_KEYS, ["month"]
    )
    gauges = evaluate_flags(with_settings(latest, settings)).withColumn(
        "flag", F.explode(F.lit(list(FLAGS)))
    )

    def build_flag_case_sql(exprs_by_flag: Mapping[str, str]) -> str:
        return f"case flag {' '.join(f'when {flag!r} then {expr}' for flag, expr in exprs_by_flag.items())} end"

    flipped = derive_columns(
        gauges,
        {
            flag_column(flag): f"({flag_column(flag)} is true) <> (flag = '{flag}')"
            for flag in FLAGS
        },
        flag_on=build_flag_case_sql({flag: flag_column(flag) for flag in FLAGS}),
        distance=round_float_noise(build_flag_case_sql(_THRESHOLD_DISTANCES)),
    )
    labels = broadcast_rules(flag_rules, FLAGS).select(
        *alias_columns(flag="key"), "label"
    )
    outcomes = derive_columns(
        count_flags(flipped), stance_if_flipped=next_stance()
    ).join(labels, "flag", "left")
    output_columns = (
        "flag",
        "month",
        "label",
        "flag_on",
        "distance",
        "stance",
        "stance_if_flipped",
    )
    return outcomes.select(
        *ECONOMY_KEYS,
        *output_columns,
        *alias_columns(decisive="stance_if_flipped <> stance"),
    )


def season_what_if(
    regime: DataFrame, settings: SignalSettings = DEFAULT_SIGNALS
) -> DataFrame:
    """Project the season three months ahead for a grid of policy rate and ten-year yield moves.

    At that horizon, the baseline for the six-month changes is the rates from three months ago.
    """
    latest = keep_greatest(regime, ECONOMY_KEYS, ["month"]).dropna(
        subset=["ff", "y10", "ff_3m_ago", "y10_3m_ago"]
    )
    moves_bp = F.lit(list(WHAT_IF_MOVES_BP))
    grid = latest.withColumn("ff_move_bp", F.explode(moves_bp)).withColumn(
        "y10_move_bp", F.explode(moves_bp)
    )
    scenarios = derive_columns(
        grid,
        d6_ff=round_float_noise("ff + ff_move_bp / 100 - ff_3m_ago"),
        d6_10=round_float_noise("y10 + y10_move_bp / 100 - y10_3m_ago"),
    )
    projections = derive_columns(
        classify_season(with_settings(scenarios, settings)),
        next_season="coalesce(season_reading, season)",
    )
    change_columns = alias_columns(changes="not (next_season <=> season)")
    return projections.select(
        *ECONOMY_KEYS,
        "month",
        "ff_move_bp",
        "y10_move_bp",
        "d6_ff",
        "d6_10",
        "next_season",
        *change_columns,
    )
