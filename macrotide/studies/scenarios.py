"""Robustness study: measure how sensitive the signals are to alternative settings.

The panel is computed once and packed into one row per economy. Those rows are cross joined with the *variants*,
the distinct combinations of settings in the scenario table, on a task grid that partitions both sides. Settings
become columns and the variant is part of the window key, so the query plan is the same for any number of scenarios.
"""

from dataclasses import fields
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.operators.alignment import interval_join, pair_on_grid
from macrotide.operators.reshaping import stack_columns
from macrotide.operators.sequences import ordered_window
from macrotide.plans.episodes import stance_episodes
from macrotide.plans.panel import (
    PHASE_AXES,
    SEASON_AXES,
    WINDOW_SETTING_BY_LEVEL,
    feature_columns,
    with_settings,
)
from macrotide.plans.signals import apply_rules
from macrotide.session import materialize
from macrotide.settings import DEFAULT_SIGNALS, SignalSettings
from macrotide.vocabulary import CYCLES, ECONOMY_KEYS

VARIANT_KEYS = ("cell", *ECONOMY_KEYS, "variant")

_SETTING_NAMES = tuple(field.name for field in fields(SignalSettings))
# Panel columns used by the rules that do not depend on any setting.
_FIXED_INDICATOR_COLUMNS = (
    *WINDOW_SETTING_BY_LEVEL,
    "ff_bd",
    "lr_ff",
    "sloos",
    "y2ff",
    "sahm",
    "sma10",
    "claims3",
)


class RobustnessStudy:
    """Evaluate the signal rules for each scenario against the default settings used to build ``panel``.

    Scenarios whose window or memory setting is less than one month are excluded.
    """

    def __init__(
        self,
        panel: DataFrame,
        scenarios: DataFrame,
        default: SignalSettings = DEFAULT_SIGNALS,
    ):
        self._panel, self._default = panel, default
        valid_scenarios = derive_columns(
            scenarios.filter("least(season_window, phase_window, memory_months) >= 1"),
            spread_source="if(spread_source = 'business_day', spread_source, 'mean_7day')",
        )
        self._scenarios = derive_columns(
            valid_scenarios, variant=F.xxhash64(*_SETTING_NAMES)
        )

    @cached_property
    def months(self) -> DataFrame:
        """Monthly labels and flags for every variant."""
        return self._under_all_variants(self._panel)

    def of_stance(self) -> "RobustnessStudy":
        """Return a study with default season settings. They never affect the stance, so fewer variants are needed."""
        season_defaults = {
            name: F.lit(getattr(self._default, name))
            for name in ("season_window", "season_gate")
        }
        return RobustnessStudy(
            self._panel, derive_columns(self._scenarios, season_defaults), self._default
        )

    def by_scenario(self, variant_results: DataFrame) -> DataFrame:
        """Repeat each variant's rows for every ``scenario`` that shares its settings."""
        return (
            self._scenarios.select("variant", "scenario")
            .join(variant_results, "variant")
            .drop("variant", "cell")
        )

    def sweep(self, periods: DataFrame) -> DataFrame:
        """Count episodes, defensive months and the marked busts and shocks they overlap, per scenario and economy."""
        with_previous_stance = derive_columns(
            self.months, previous=F.lag("stance").over(ordered_window(VARIANT_KEYS))
        )
        summaries = with_previous_stance.groupBy(*VARIANT_KEYS).agg(
            *alias_columns(
                episodes="count_if(stance = 'reduce' and not (previous <=> 'reduce'))",
                defensive="collect_list(case when stance = 'reduce' then month end)",
            )
        )
        runs = materialize(summaries, "scenario-runs")

        stress_periods = periods.filter("period_kind in ('bust', 'shock')")
        bust_count = "count_if(period_kind = 'bust')"
        shock_count = "count_if(period_kind = 'shock')"
        totals = stress_periods.groupBy(*ECONOMY_KEYS).agg(
            *alias_columns(n_busts=bust_count, n_shocks=shock_count)
        )
        defensive_months = runs.select(
            *VARIANT_KEYS, *alias_columns(month="explode(defensive)")
        )
        hits = (
            interval_join(
                defensive_months,
                stress_periods,
                ECONOMY_KEYS,
                "month",
                "start_month",
                "end_month",
            )
            .select(*VARIANT_KEYS, "period_id", "period_kind")
            .distinct()
            .groupBy(*VARIANT_KEYS)
            .agg(*alias_columns(busts_caught=bust_count, shocks_fired=shock_count))
        )
        count_columns = ["n_busts", "busts_caught", "n_shocks", "shocks_fired"]
        with_counts = (
            runs.join(totals, list(ECONOMY_KEYS), "left")
            .join(hits, list(VARIANT_KEYS), "left")
            .fillna(0, count_columns)
        )
        return self.by_scenario(
            with_counts.selectExpr(
                *VARIANT_KEYS,
                "episodes",
                "bigint(size(defensive)) as months_defensive",
                *count_columns,
            )
        )

    def label_changes(self) -> DataFrame:
        """Count the months whose label differs from the default settings' label, per scenario and cycle."""
        baseline = derive_columns(self._usual_months(), usual=F.struct(*CYCLES))
        change_counts = {
            cycle: f"count_if(not ({cycle} <=> usual.{cycle}))" for cycle in CYCLES
        }
        variant_months = self._under_all_variants(baseline, "usual")
        by_economy = variant_months.groupBy(*VARIANT_KEYS).agg(
            *alias_columns(change_counts, months="count(*)")
        )
        by_cycle = stack_columns(
            by_economy, ["variant", "months"], "cycle", "changed", list(CYCLES)
        )
        agg_exprs = alias_columns(
            n_months="sum(months)",
            n_changed="sum(changed)",
            n_economies_changed="count_if(changed > 0)",
            max_changed_share="max(changed / months)",
        )
        return self.by_scenario(by_cycle.groupBy("variant", "cycle").agg(*agg_exprs))

    def episodes(self) -> DataFrame:
        """Return each scenario's episodes, classified as ``same``, ``shifted`` or ``new`` versus the default settings."""
        window = ordered_window(ECONOMY_KEYS)
        is_reduce = F.col("stance") == "reduce"
        prev_is_reduce, next_is_reduce = (
            shift(is_reduce, 1, False).over(window) for shift in (F.lag, F.lead)
        )
        baseline = derive_columns(
            self._usual_months(),
            usual=F.struct(
                *alias_columns(
                    reduces=is_reduce, before=prev_is_reduce, after=next_is_reduce
                )
            ),
        )
        versus_default = """
            case when every(usual.reduces) and not min_by(usual.before, month) and not max_by(usual.after, month)
                 then 'same' when any(usual.reduces) then 'shifted' else 'new' end"""
        episodes = stance_episodes(
            self._under_all_variants(baseline, "usual"),
            VARIANT_KEYS,
            versus_default=versus_default,
        )
        return self.by_scenario(episodes.drop("spx_in", "spx_out", "is_open"))

    def _usual_months(self) -> DataFrame:
        return apply_rules(with_settings(self._panel, self._default))

    def _under_all_variants(
        self, panel: DataFrame, *passthrough_columns: str
    ) -> DataFrame:
        """Apply the rules per variant. The calendar bounds each packed array's size, and lookbacks index into it."""
        month_struct = F.struct(
            "month", *_FIXED_INDICATOR_COLUMNS, *passthrough_columns
        )
        packed = panel.groupBy(*ECONOMY_KEYS).agg(
            F.sort_array(F.collect_list(month_struct)).alias("panel")
        )
        cross_joined = pair_on_grid(
            packed,
            ECONOMY_KEYS,
            self._scenarios.select("variant", *_SETTING_NAMES).distinct(),
            ["variant"],
        )
        lookbacks = {
            f"{level}_before": f"get(panel, at - {window}).{level}"
            for level, window in WINDOW_SETTING_BY_LEVEL.items()
        }
        exploded = cross_joined.select(
            "*", F.posexplode_outer("panel").alias("at", "readings")
        )
        with_lookbacks = exploded.select(
            *VARIANT_KEYS, *_SETTING_NAMES, "readings.*", *alias_columns(lookbacks)
        )
        return apply_rules(
            derive_columns(
                with_lookbacks, feature_columns(["spr", *SEASON_AXES, *PHASE_AXES])
            ),
            VARIANT_KEYS,
        )
