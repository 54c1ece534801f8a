"""The indicator monitor, and the axis caps that stop outliers from dominating a chart's scale."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.functions.numeric import round_float_noise
from macrotide.functions.text import read_number
from macrotide.operators.medians import compute_median_and_mad
from macrotide.operators.reshaping import stack_columns, tag_matches
from macrotide.plans.facts import known_values
from macrotide.plans.rules import broadcast_rules
from macrotide.plans.signals import FLAG_COLUMNS
from macrotide.settings import DEFAULT_TIMELINE, Timeline
from macrotide.vocabulary import (
    ECONOMY_KEYS,
    FLAGS,
    INDICATORS,
    SERIES_KEYS,
    flag_column,
)

_ROBUST_CAP = "med + 6 * mad"
# Limits the rank error of percentile_approx to 0.1%.
SKETCH_ACCURACY = 1000

# Conditions for a good (+2) and a fair (0) reading under each scoring rule. Anything else scores -2.
_SCORE_RULES = {
    "le": ("reading <= score_t1", "false"),
    "ge": ("reading >= score_t1", "false"),
    "band": ("reading >= score_t1", "reading >= score_t2"),
}


def indicator_monitor(regime: DataFrame, indicator_rules: DataFrame) -> DataFrame:
    """Return each indicator's monthly reading with its thresholds, score and flag.

    Scores are computed from the unscaled reading; ``value`` is in the rule's display unit.
    """
    readings = stack_columns(
        regime,
        [*ECONOMY_KEYS, "month", *FLAG_COLUMNS],
        "indicator",
        "reading",
        INDICATORS,
    )
    with_rules = (
        readings.filter("reading is not null")
        .join(
            broadcast_rules(indicator_rules, INDICATORS),
            F.col("indicator") == F.col("key"),
        )
        .filter("(month < first_month) is not true")
    )
    score_cases = (
        f"when '{rule}' then if({good}, 2, if({fair}, 0, -2))"
        for rule, (good, fair) in _SCORE_RULES.items()
    )
    flag_cases = (f"when '{flag}' then {flag_column(flag)}" for flag in FLAGS)
    scored = derive_columns(
        with_rules,
        value="if(unit = 'k', reading / 1000, reading)",
        score=f"case score_rule {' '.join(score_cases)} end",
        flag_on=f"case flag_key {' '.join(flag_cases)} end",
        in_display_window="true",
    )
    return scored.select(
        *(*ECONOMY_KEYS, "month", "indicator"),
        *("monitor_group", "title", "unit"),
        *("value", "score", "flag_key", "flag_on"),
        *(
            "score_t1",
            "score_t2",
            "flag_threshold",
            "ref_lines",
            "clip",
            "in_display_window",
        ),
    )


def monitor_caps(
    monitor: DataFrame, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute the axis cap per clipped indicator and display range, floored at its highest reference line."""
    # Unclipped indicators only contribute to the latest month. The calendar and fixed indicator set bound each list's size.
    readings_sql = (
        "collect_list(if(clip = 1, struct(month, indicator, ref_lines, value), null))"
    )
    per_economy = monitor.groupBy(*ECONOMY_KEYS).agg(
        *alias_columns(latest="max(month)", readings=readings_sql)
    )
    clipped = per_economy.select(*ECONOMY_KEYS, "latest", F.inline("readings"))
    range_conditions = {
        "all": F.col("month") >= timeline.display_start,
        "since2000": F.col("month") >= date(2000, 1, 1),
        "last10y": "month > add_months(latest, -120)",
    }
    with_range_key = tag_matches(clipped, "range_key", range_conditions)
    stats = compute_median_and_mad(
        with_range_key, [*ECONOMY_KEYS, "range_key", "indicator", "ref_lines"]
    )
    ref_lines = derive_columns(stats, line=F.explode_outer(F.split("ref_lines", r"\|")))
    with_max_ref = ref_lines.groupBy(*stats.columns).agg(
        *alias_columns(max_ref=F.max(F.zeroifnull(read_number("line"))))
    )
    with_cap = derive_columns(
        with_max_ref, cap=F.greatest(round_float_noise(_ROBUST_CAP), "max_ref")
    )
    caps = with_cap.select(
        *ECONOMY_KEYS,
        "range_key",
        "indicator",
        "med",
        "mad",
        "observed_max",
        "max_ref",
        "cap",
    )
    return derive_columns(caps, is_clipped="observed_max > cap")


def compute_series_caps(observations: DataFrame) -> DataFrame:
    """Compute an axis cap for each series at its native frequency, using approximate medians."""
    stats = compute_median_and_mad(
        known_values(observations),
        SERIES_KEYS,
        median=lambda value: F.percentile_approx(value, 0.5, SKETCH_ACCURACY),
    )
    return derive_columns(
        derive_columns(stats, cap=_ROBUST_CAP), is_clipped="observed_max > cap"
    )


def compute_indicator_percentiles(monitor: DataFrame) -> DataFrame:
    """Compute approximate 10th, 50th and 90th percentiles across economies for each indicator and month."""
    percentiles = monitor.groupBy("indicator", "month").agg(
        *alias_columns(
            n_economies="count(*)",
            n_flag_on="count_if(flag_on)",
            band=F.percentile_approx("value", [0.1, 0.5, 0.9], SKETCH_ACCURACY),
        )
    )
    return derive_columns(
        percentiles, p10="band[0]", p50="band[1]", p90="band[2]"
    ).drop("band")
