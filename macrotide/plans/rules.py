"""Parse the label and threshold lists shared by all economies into fixed-schema tables."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.functions.documents import (
    json_field_type,
    parse_json_object,
    string_fields_ddl,
)
from macrotide.functions.text import blank_to_null, read_date, read_integer, read_number

# The fields of each list, in column order. Fields are strings unless they have a parser in ``_FIELD_PARSERS``.
RULE_FIELDS = {
    "seasons": (
        "label",
        "curve_move",
        "rates",
        "curve",
        "description",
        "asset_class",
        "bonds",
        "sectors",
    ),
    "phases": ("phase_no", "label", "equities", "spreads", "banks", "companies"),
    "stances": ("label", "description"),
    "flags": ("stage", "label", "rule", "rationale", "series"),
    "indicators": (
        "monitor_group",
        "title",
        "unit",
        "score_rule",
        "score_t1",
        "score_t2",
        "flag_key",
        "flag_rule",
        "flag_threshold",
        "ref_lines",
        "first_month",
        "clip",
    ),
}


def _parse_boolean_flag(field: str) -> Column:
    return F.expr(f"if({field} = 'true', 1, 0)")


_FIELD_PARSERS = {
    "phase_no": partial(read_integer, data_type="int"),
    "score_t1": read_number,
    "score_t2": read_number,
    "flag_threshold": read_number,
    "first_month": read_date,
    "clip": _parse_boolean_flag,
}


def rule_table(rule_entries: DataFrame, list_name: str) -> DataFrame:
    """Parse one rule list into a table keyed by ``key``. Missing, empty and unparseable fields become null.

    Objects and arrays count as unparseable. A boolean flag is 1 only for the JSON literal ``true``, not ``"true"``.
    """
    fields = RULE_FIELDS[list_name]
    entries = derive_columns(
        rule_entries.filter(F.col("list_name") == list_name),
        entry=parse_json_object("entry_json", string_fields_ddl(fields)),
    )

    def extract_field(name: str) -> Column:
        invalid_types = [
            "OBJECT",
            "ARRAY",
            *(["STRING"] if _FIELD_PARSERS.get(name) is _parse_boolean_flag else []),
        ]
        return F.when(
            json_field_type("entry_json", name).isin(invalid_types), None
        ).otherwise(F.col(f"entry.{name}"))

    extracted = entries.select(
        *alias_columns(key="entry_key"),
        *alias_columns({name: extract_field(name) for name in fields}),
    )
    return derive_columns(
        extracted,
        {name: _FIELD_PARSERS.get(name, blank_to_null)(name) for name in fields},
    )


def broadcast_rules(rules: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Filter the rules to ``keys`` and add a broadcast hint. Keys are unique, so their count bounds the table size."""
    return F.broadcast(rules.filter(F.col("key").isin(*keys)))
