"""Validate computed labels against periods labeled manually by an analyst."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import alias_columns
from macrotide.operators.alignment import interval_join
from macrotide.operators.reshaping import stack_columns
from macrotide.vocabulary import CYCLES, ECONOMY_KEYS


def find_label_mismatches(regime: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the months in each labeled period whose season, phase or stance differs from the expected label."""
    labels = stack_columns(
        regime, [*ECONOMY_KEYS, "month"], "period_kind", "actual", list(CYCLES)
    )
    expectations = periods.filter(F.col("period_kind").isin(*CYCLES))
    joined = interval_join(
        labels,
        expectations,
        [*ECONOMY_KEYS, "period_kind"],
        "month",
        "start_month",
        "end_month",
    )
    return joined.filter("not (period_label <=> actual)").select(
        "period_id",
        *ECONOMY_KEYS,
        "month",
        "period_kind",
        *alias_columns(expected="period_label"),
        "actual"
    )


def find_untested_periods(months: DataFrame, periods: DataFrame) -> DataFrame:
    """Return labeled periods that contain none of the given months and so trivially pass ``find_label_mismatches``."""
    expectations = periods.filter(F.col("period_kind").isin(*CYCLES))
    tested = interval_join(
        months.select(*ECONOMY_KEYS, "month"),
        expectations,
        ECONOMY_KEYS,
        "month",
        "start_month",
        "end_month",
    )
    return expectations.join(
        tested.select("period_id").distinct(), "period_id", "left_anti"
    )
