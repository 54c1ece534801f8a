"""Signal rules: rate season, credit phase, eleven flags and the portfolio stance.

The rules read their thresholds from columns named after the fields of ``SignalSettings``. In the
mart these are literals that the optimizer constant-folds; in the robustness study they vary by
scenario. Both therefore run exactly the same rules.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns
from macrotide.functions.months import month_index
from macrotide.operators.sequences import (
    forward_fill,
    debounce,
    was_true_within,
    ordered_window,
    latch,
)
from macrotide.plans.panel import PHASE_AXES, SEASON_AXES, with_settings
from macrotide.settings import (
    DEFAULT_SIGNALS,
    DEFAULT_TIMELINE,
    SignalSettings,
    Timeline,
)
from macrotide.vocabulary import (
    BREAKDOWN_FLAGS,
    ECONOMY_KEYS,
    FLAGS,
    RECOVERY_FLAGS,
    VULNERABILITY_FLAGS,
    flag_column,
)

# SQL condition for each flag. A null input makes the flag false, except for ``_NULLABLE_FLAGS``, which stay null.
FLAG_CONDITIONS = {
    "S1": "spr < 0",
    "S2": "ff > lr_ff",
    "S3": "sloos > 0",
    "S4": "phase = 'leverage'",
    "T1": "phase = 'riskoff'",
    "T2": "y2ff < 0",
    "T3": "sahm >= 0.5",
    "T4": "spx < sma10",
    "H1": "phase = 'repair'",
    "H2": "claims3 < 0",
    "H3": "spx > sma10",
}
_NULLABLE_FLAGS = ("S2", "S3")
_IS_VULNERABLE = "n_s >= vulnerability_min"
_IS_BREAKDOWN = "n_t >= breakdown_min and (f_t1 or not require_t1)"
_IS_RECOVERY = "n_h >= recovery_min"
_FLAGS_BY_COUNT_COLUMN = {
    "n_s": VULNERABILITY_FLAGS,
    "n_t": BREAKDOWN_FLAGS,
    "n_h": RECOVERY_FLAGS,
}

# Seasons are keyed by (rates rose, curve steepened), phases by (equities rose, credit spread widened).
_SEASON_QUADRANTS = {
    (True, True): "spring",
    (True, False): "summer",
    (False, False): "autumn",
    (False, True): "winter",
}
_PHASE_QUADRANTS = {
    (True, False): "riskon",
    (True, True): "leverage",
    (False, True): "riskoff",
    (False, False): "repair",
}

FLAG_COLUMNS = tuple(flag_column(flag) for flag in FLAGS)
# Panel columns that the mart passes through to dashboards.
_READING_COLUMNS = (
    *(
        "ff",
        "y2",
        "y10",
        "baa",
        "spx",
        "sma10",
        "spxgap",
        "spr",
        "y2ff",
        "ffgap",
        "claims3",
    ),
    *(
        "ff12",
        "y1012",
        "baa12",
        "usd12",
        "sahm",
        "sloos",
        "lr_ff",
        "claims",
        "rec",
        "ff_3m_ago",
        "y10_3m_ago",
    ),
)


def classify_season(features: DataFrame) -> DataFrame:
    """Add the yield curve's level change ``lvl``, its slope change ``slp`` and the resulting ``season_reading``.

    The reading is null unless at least one end of the curve has moved by ``season_gate`` or more.
    """
    with_axes = derive_columns(features, lvl="(d6_ff + d6_10) / 2", slp="d6_10 - d6_ff")
    has_moved = "abs(d6_ff) >= season_gate or abs(d6_10) >= season_gate"
    return derive_columns(
        with_axes,
        season_reading=F.when(
            F.expr(has_moved),
            _quadrant_label("lvl >= 0", "slp >= 0", _SEASON_QUADRANTS),
        ),
    )


def forward_fill_season(
    readings: DataFrame, keys: Sequence[str] = ECONOMY_KEYS
) -> DataFrame:
    """Forward-fill ``season_reading`` into ``season`` and mark the filled months with ``season_carried``."""
    filled = derive_columns(
        readings, season=forward_fill("season_reading", ordered_window(keys))
    )
    return derive_columns(
        filled, season_carried="season is not null and season_reading is null"
    )


def classify_phase(features: DataFrame) -> DataFrame:
    """Add ``phase_reading``, based on the changes in equity prices and the credit spread."""
    return derive_columns(
        features,
        phase_reading=_quadrant_label("eq6 > 0", "dsp6 >= 0", _PHASE_QUADRANTS),
    )


def confirm_phase(readings: DataFrame, keys: Sequence[str] = ECONOMY_KEYS) -> DataFrame:
    """Add ``phase``, the latest reading confirmed by ``phase_confirm`` consecutive equal readings."""
    return debounce(
        readings,
        "phase",
        "phase_reading",
        ordered_window(keys),
        confirmations="phase_confirm",
    )


def add_flags_and_trigger(
    panel: DataFrame, keys: Sequence[str] = ECONOMY_KEYS
) -> DataFrame:
    """Classify season and phase, then add the flags, their counts by stage and ``trigger_reduce``.

    The trigger fires on a breakdown in an economy that was vulnerable within ``memory_months``. The lookback
    is needed because signals such as an inverted curve tend to disappear just as the breakdown begins.
    """
    cycles = confirm_phase(
        forward_fill_season(classify_phase(classify_season(panel)), keys), keys
    )
    was_vulnerable = was_true_within(
        _IS_VULNERABLE, ordered_window(keys), month_index("month"), "memory_months"
    )
    return derive_columns(
        count_flags(evaluate_flags(cycles)),
        trigger_reduce=F.expr(_IS_BREAKDOWN) & was_vulnerable,
    )


def evaluate_flags(readings: DataFrame) -> DataFrame:
    """Add the eleven flag columns. The input must contain the readings and ``phase``."""
    flag_exprs = {
        flag_column(flag): (
            condition if flag in _NULLABLE_FLAGS else f"({condition}) is true"
        )
        for flag, condition in FLAG_CONDITIONS.items()
    }
    return derive_columns(readings, flag_exprs)


def count_flags(flags: DataFrame) -> DataFrame:
    """Add ``n_s``, ``n_t`` and ``n_h``: the number of active flags in each stage."""
    count_exprs = {
        name: " + ".join(f"int({flag_column(flag)} is true)" for flag in stage_flags)
        for name, stage_flags in _FLAGS_BY_COUNT_COLUMN.items()
    }
    return derive_columns(flags, count_exprs)


def add_stance(flags: DataFrame, keys: Sequence[str] = ECONOMY_KEYS) -> DataFrame:
    """Add ``stance``, a month-to-month state machine computed with window functions instead of recursion.

    ``reduce`` is a latch, set by the trigger and reset by enough recovery flags.
    ``restore`` starts the month after ``reduce`` ends and lasts until a later month has no breakdown flag.
    Otherwise the stance is ``nochase`` if the current month is vulnerable and ``normal`` if not.
    """
    window = ordered_window(keys)
    latched = latch(
        flags, "_reducing", window, switch_on="trigger_reduce", switch_off=_IS_RECOVERY
    )
    with_restore_bounds = derive_columns(
        latched,
        _restore_from=forward_fill(
            "case when _reducing then add_months(month, 1) end", window
        ),
        _last_calm=forward_fill("case when n_t = 0 then month end", window),
    )
    stance = f"""case when _reducing then 'reduce'
                      when _restore_from >= coalesce(_last_calm, _restore_from) then 'restore'
                      when {_IS_VULNERABLE} then 'nochase'
                      else 'normal' end"""
    return derive_columns(with_restore_bounds, stance=stance).drop(
        "_reducing", "_restore_from", "_last_calm"
    )


def prior_stance_columns(
    settings: SignalSettings, keys: Sequence[str] = ECONOMY_KEYS
) -> dict[str, Column]:
    """Return window expressions over ``stance`` and ``n_s`` for the prior state that a month's stance depends on."""
    window = ordered_window(keys)
    lookback_months = settings.memory_months - 1
    return {
        "previous_stance": F.lag("stance").over(window),
        "remembered_n_s": (
            F.max("n_s").over(window.rowsBetween(-lookback_months, -1))
            if lookback_months
            else F.expr("int(null)")
        ),
    }


def next_stance() -> Column:
    """Return one state transition of ``add_stance``. Requires the settings, flag counts and ``prior_stance_columns``."""
    return F.expr(
        f"""case when previous_stance = 'reduce' then if({_IS_RECOVERY}, 'restore', 'reduce')
                 when {_IS_BREAKDOWN} and greatest(n_s, remembered_n_s) >= vulnerability_min then 'reduce'
                 when previous_stance = 'restore' and n_t > 0 then 'restore'
                 when {_IS_VULNERABLE} then 'nochase'
                 else 'normal' end"""
    )


def apply_rules(panel: DataFrame, keys: Sequence[str] = ECONOMY_KEYS) -> DataFrame:
    """Apply all signal rules to a panel that already has the settings columns."""
    return add_stance(add_flags_and_trigger(panel, keys), keys)


def build_monthly_flags(
    panel: DataFrame,
    settings: SignalSettings = DEFAULT_SIGNALS,
    keys: Sequence[str] = ECONOMY_KEYS,
) -> DataFrame:
    """Compute the flags for one set of settings, plus ``s24``: the maximum ``n_s`` in the trigger's lookback window."""
    lookback_window = ordered_window(keys).rowsBetween(
        1 - settings.memory_months, Window.currentRow
    )
    return derive_columns(
        add_flags_and_trigger(with_settings(panel, settings), keys),
        s24=F.max("n_s").over(lookback_window),
    )


def regime(
    panel: DataFrame,
    settings: SignalSettings = DEFAULT_SIGNALS,
    timeline: Timeline = DEFAULT_TIMELINE,
    keys: Sequence[str] = ECONOMY_KEYS,
) -> DataFrame:
    """Build the regime mart: monthly labels and flags with their underlying readings.

    Recovery flags are masked to false unless the stance is defensive; ``n_h`` counts them regardless.
    """
    # Every window pass copies each column, so pack the pass-through columns into a single struct.
    packed = derive_columns(panel, readings=F.struct(*_READING_COLUMNS))
    masked_flags = (
        f"{name} and stance in ('reduce', 'restore') as {name}"
        for name in map(flag_column, RECOVERY_FLAGS)
    )
    return add_stance(build_monthly_flags(packed, settings, keys), keys).selectExpr(
        *keys,
        "month",
        *("season", "season_carried", "lvl", "slp", *SEASON_AXES),
        *("phase", *PHASE_AXES),
        *("stance", *_FLAGS_BY_COUNT_COLUMN, "s24"),
        *map(flag_column, (*VULNERABILITY_FLAGS, *BREAKDOWN_FLAGS)),
        *masked_flags,
        "readings.*",
        f"month >= date '{timeline.display_start}' as in_display_window",
    )


def format_active_flags(flags: Sequence[str], separator: str) -> Column:
    """Concatenate the names of the active flags, in the given order."""
    return F.concat_ws(
        separator,
        *(F.expr(f"case when {flag_column(flag)} then '{flag}' end") for flag in flags),
    )


def _quadrant_label(
    x_condition: str, y_condition: str, labels: dict[tuple[bool, bool], str]
) -> Column:
    """Map two boolean conditions to a quadrant label, or to null if either is null."""
    cases = " ".join(
        f"when ({x_condition}) = {x} and ({y_condition}) = {y} then '{label}'"
        for (x, y), label in labels.items()
    )
    return F.expr(f"case {cases} end")
