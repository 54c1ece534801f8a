"""Deduplication, version history, upsert and diff operators for tables with multiple versions per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.operators.sequences import ordered_window, unbounded_window


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order_by`` order.

    Spark plans this pattern as a window group limit on both sides of the shuffle, so each input
    partition emits at most one row per key, however many duplicates there are.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def keep_greatest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` columns, compared in order, nulls last."""
    return keep_first(df, keys, [F.desc_nulls_last(name) for name in order_by])


def flag_changes(
    df: DataFrame, keys: Sequence[str], time_column: str, value_column: str = "value"
) -> DataFrame:
    """Compare each row with the previous row of its key. Expects one row per key and ``time_column``.

    Adds ``previous_value``, ``is_new`` for a key's first row, and ``is_revised`` for a later row
    whose value differs. The comparison is null-safe.
    """
    window = ordered_window(keys, time_column)
    with_previous = derive_columns(
        df,
        previous_value=F.lag(value_column).over(window),
        is_new=F.isnull(F.lag(time_column).over(window)),
    )
    return derive_columns(
        with_previous,
        is_revised=f"not is_new and not ({value_column} <=> previous_value)",
    )


def build_version_history(
    df: DataFrame, keys: Sequence[str], time_column: str, value_column: str = "value"
) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of equal values and its validity period.

    Expects one row per key and day. Returns ``version_no``, the value, ``valid_from``, ``valid_to``
    (null for the current version) and ``n_rows``. All steps share one partitioning and one sort.
    """
    window = ordered_window(keys, time_column)
    numbered = derive_columns(
        df,
        _row=F.row_number().over(window),
        _rows=F.count("*").over(unbounded_window(window)),
    )
    version_starts = flag_changes(numbered, keys, time_column, value_column).filter(
        "is_new or is_revised"
    )
    return version_starts.select(
        *keys,
        *alias_columns(version_no=F.row_number().over(window)),
        value_column,
        *alias_columns(
            valid_from=time_column,
            valid_to=F.date_sub(F.lead(time_column).over(window), 1),
        ),
        *alias_columns(
            n_rows=F.coalesce(F.lead("_row").over(window), F.col("_rows") + 1)
            - F.col("_row")
        ),
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_column: str = "value",
) -> DataFrame:
    """Merge ``source`` into ``target``. Both must have one row per key and a non-null ``time_column``.

    A source row overwrites the target row unless it is older, even if its value is null. ``change``
    records the outcome for each key: ``inserted``, ``revised``, ``confirmed`` or ``kept``.
    """
    incoming = source.select(
        *keys, *alias_columns(_value=value_column, _time=time_column)
    )
    merged = derive_columns(
        target.join(incoming, list(keys), "full"),
        change=f"""case when {time_column} is null then 'inserted'
                        when _time is null or _time < {time_column} then 'kept'
                        when _value <=> {value_column} then 'confirmed'
                        else 'revised' end""",
    )
    merge_exprs = {
        value_column: f"if(change = 'kept', {value_column}, _value)",
        time_column: f"greatest({time_column}, _time)",
    }
    return merged.select(*keys, *alias_columns(merge_exprs), "change")


def count_differences(
    before: DataFrame, after: DataFrame, keys: Sequence[str], decimals: int = 6
) -> DataFrame:
    """Count, per key, the rows in two versions of a table and how many were added or removed.

    Compares whole rows, null-safely and counting duplicates, so a changed row is both added and removed.
    """
    rounded_columns = {
        name: F.round(name, decimals)
        for name, dtype in before.dtypes
        if dtype == "double"
    }
    combined = derive_columns(
        derive_columns(before, _is_after="false").unionByName(
            derive_columns(after, _is_after="true")
        ),
        rounded_columns,
    )
    row_counts = combined.groupBy(*before.columns).agg(
        *alias_columns(_old="count_if(not _is_after)", _new="count_if(_is_after)")
    )
    return row_counts.groupBy(*keys).agg(
        *alias_columns(
            n_before="sum(_old)",
            n_after="sum(_new)",
            n_new="sum(greatest(_new - _old, 0))",
            n_gone="sum(greatest(_old - _new, 0))",
        )
    )


def unmatched_rows(
    before: DataFrame,
    after: DataFrame,
    owner: Sequence[str],
    keys: Sequence[str],
    decimals: int = 6,
) -> DataFrame:
    """Return the rows whose counts differ between two versions of a table, in a table-independent schema.

    The output has the ``owner`` columns, ``row_key`` as a string, ``cells`` (column names and rounded values as
    strings), ``surplus`` (count after minus count before), and ``was_there`` and ``is_there`` (whether the key exists
    before and after). Identical rows cancel out first, so only the few remaining rows are cast to strings, and
    only for keys present in both versions.
    """
    combined = (
        derive_columns(before, _is_after="false")
        .unionByName(derive_columns(after, _is_after="true"))
        .repartition(*owner, *keys)
    )
    row_counts = combined.groupBy(*before.columns).agg(
        *alias_columns(_old="count_if(not _is_after)", _new="count_if(_is_after)")
    )
    key_window = Window.partitionBy(*owner, *keys)
    flagged = derive_columns(
        row_counts,
        _was_there=F.max("_old").over(key_window) > 0,
        _is_there=F.max("_new").over(key_window) > 0,
    )
    value_exprs = {
        name: f"round(`{name}`, {decimals})" if dtype == "double" else f"`{name}`"
        for name, dtype in before.dtypes
    }
    cell_structs = ", ".join(
        f"struct('{name}' as name, string({expr}) as text)"
        for name, expr in value_exprs.items()
    )
    return flagged.filter("_old <> _new").select(
        *owner,
        *alias_columns(
            row_key=F.concat_ws("|", *keys),
            cells=f"if(_was_there and _is_there, array({cell_structs}), null)",
        ),
        *alias_columns(
            surplus="_new - _old", was_there="_was_there", is_there="_is_there"
        ),
    )


def classify_changes(unmatched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Classify each key from ``unmatched_rows`` that differs after rounding as ``inserted``, ``deleted`` or ``updated``.

    For updates, ``changed_columns`` lists the sorted names of the columns whose values differ, counting duplicates.
    """
    group_keys = [*keys, "was_there", "is_there"]
    surplus_agg = alias_columns(surplus="sum(surplus)")
    differing_rows = (
        unmatched.repartition(*keys)
        .groupBy(*group_keys, "cells")
        .agg(*surplus_agg)
        .filter("surplus <> 0")
    )
    cells = differing_rows.select(
        *group_keys,
        "surplus",
        F.inline_outer(F.expr("if(was_there and is_there, cells, null)")),
    )
    changed_columns_expr = (
        "array_join(sort_array(collect_set(if(surplus <> 0, name, null))), ',')"
    )
    key_diffs = (
        cells.groupBy(*group_keys, "name", "text")
        .agg(*surplus_agg)
        .groupBy(*group_keys)
        .agg(*alias_columns(names=changed_columns_expr))
    )
    change_type = "case when not was_there then 'inserted' when not is_there then 'deleted' else 'updated' end"
    return key_diffs.select(
        *keys,
        *alias_columns(
            change=change_type,
            changed_columns="if(was_there and is_there, names, null)",
        ),
    )
