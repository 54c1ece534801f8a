"""Reference SQL for the queries, in DuckDB's dialect, over views named after the input tables.

The tests use these statements as an independent oracle. They favour simplicity over speed and, where
possible, use different techniques from the Spark code: recursion, self-joins and correlated subqueries.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_TABLE_NAME_PATTERN = re.compile(r"\b(?:from|join)\s+(\w+)")
_SUBSTITUTION_PATTERN = re.compile(
    r"^-- Reads (\w+) in place of (\w+)\.$", re.MULTILINE
)
_NESTED_STATEMENT_PATTERN = re.compile(r"(?<=from )\{(\w+)\}")


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements, both final and intermediate."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def render_statement(name: str, **substitutions: str) -> str:
    """Render the named statement as self-contained SQL, with its dependencies prepended as CTEs.

    A comment such as ``-- Reads b in place of a.`` replaces dependency ``a`` with ``b`` throughout, as does ``a="b"``.
    A name in braces is inlined as a subquery. It then reads the input tables as redefined by the enclosing SQL,
    which lets a single statement compare two builds.
    """
    statement_names = set(list_statement_names())
    substitutions |= {
        original: replacement
        for replacement, original in _SUBSTITUTION_PATTERN.findall(_read_sql(name))
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        body = _read_sql(substitutions.get(cte_name, cte_name))
        for table in _TABLE_NAME_PATTERN.findall(body):
            if table in statement_names and table not in ctes:
                add_cte(table)
        ctes[cte_name] = _NESTED_STATEMENT_PATTERN.sub(
            lambda match: f"({render_statement(match[1])})", body
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} as (\n{body})" for cte_name, body in ctes.items()
    )
    return f"with {definitions}\nselect * from {name}"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
