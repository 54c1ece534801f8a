"""Resample observations of any frequency to calendar months."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.functions.months import truncate_to_month, month_diff
from macrotide.operators.sequences import ordered_window, unbounded_window


def resample_monthly(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, mean and last of the non-null values per key and month.

    Expects one row per key and date. A month whose values are all null has ``n_values`` 0.
    """
    value_date = "case when value is not null then observation_date end"
    return observations.groupBy(
        *keys, truncate_to_month("observation_date").alias("month")
    ).agg(
        *alias_columns(
            n_values="count(value)",
            mean_value="avg(value)",
            last_value=f"max_by(value, {value_date})",
            last_date=f"max({value_date})",
        )
    )


def fill_missing_months(
    monthly: DataFrame, keys: Sequence[str], start: date, through: str
) -> DataFrame:
    """Return one row per key and month, from ``start`` to the key's last month where column ``through`` is true.

    Added months are null in all other columns. Each row is exploded to cover the gap preceding it, which
    avoids joining a calendar table.
    """
    window = ordered_window(keys)
    first_month = f"date '{start}'"
    value_columns = [
        name for name in monthly.columns if name not in (*keys, "month", through)
    ]
    indexed = derive_columns(monthly, _own=month_diff(first_month, "month"))
    with_bounds = derive_columns(
        indexed,
        _previous=F.lag("_own").over(window),
        _last=F.max(F.expr(f"if({through}, _own, -1)")).over(unbounded_window(window)),
    )
    month_offsets = "sequence(greatest(_previous + 1, 0), _own)"
    exploded = derive_columns(
        with_bounds,
        _step=f"explode(case when _own between 0 and _last then {month_offsets} end)",
    )
    value_exprs = {
        name: f"case when _step = _own then {name} end" for name in value_columns
    }
    return exploded.select(
        *keys,
        *alias_columns(month=f"add_months({first_month}, _step)"),
        *alias_columns(value_exprs),
    )


def mark_month_gaps(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``months_skipped``, the number of months missing between a row and the previous row of its key."""
    with_previous = derive_columns(
        monthly, _previous=F.lag("month").over(ordered_window(keys))
    )
    months_skipped = F.greatest(month_diff("_previous", "month") - 1, F.lit(0))
    return derive_columns(with_previous, months_skipped=months_skipped).drop(
        "_previous"
    )
