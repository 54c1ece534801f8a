"""Straightforward DuckDB SQL reference implementations of selected queries, used by tests to verify results."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

BENCHMARK_CONTAMINATION_SQL = (_SQL_DIR / "benchmark_contamination.sql").read_text(
    encoding="utf-8"
)
NEAR_DUPLICATE_GROUPS_SQL = (_SQL_DIR / "near_duplicate_groups.sql").read_text(
    encoding="utf-8"
)
