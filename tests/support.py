"""Helpers for building small inputs and comparing results."""

import csv
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macrotide.queries.statements import render_statement
from macrotide.session import build_session
from macrotide.sources.inputs import SCHEMAS
from macrotide.sources.store import TableStore


def create_local_session(catalog_dir: Path) -> SparkSession:
    """Create a small local session. Its time zone is far from UTC because results must not depend on the time zone."""
    spark_conf = {
        "spark.driver.memory": "4g",
        # Skip the optimizing JIT compiler; its overhead does not pay off on tiny inputs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Pacific/Apia",
        "spark.sql.warehouse.dir": str(catalog_dir),
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def write_inputs(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty. Requires an active Spark session."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def get_sample_dir(scale: str) -> str:
    """Return the directory of a sample dataset, or skip the test if ``TEST_DATA_DIR`` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample data sets")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def month(offset: int, start: date = date(2020, 1, 1)) -> date:
    """Return the first day of the month ``offset`` months after ``start``."""
    years, months = divmod(start.month - 1 + offset, 12)
    return date(start.year + years, months + 1, 1)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in result.columns), strict=True)
    )


def read_csv_rows(store: TableStore, table: str) -> list[dict[str, str]]:
    """Read all CSV files under a published table's fixed directory with a plain CSV reader."""
    files = sorted(Path(store.root, table).rglob("*.csv"))
    return [
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    ]


def get_file_mtimes(store: TableStore, subdir: str = "") -> dict[str, int]:
    """Return the modification time of each file under a directory of the store."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(store.root, subdir).rglob("*")
        if path.is_file()
    }


def column(df: DataFrame, name: str, order: str = "month") -> list:
    """Collect the values of column ``name``, sorted by column ``order``."""
    return [value for _, value in rows(df, order, name)]


def sort_rows(tuples: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, rounding floats in the sort key so that numerical noise does not affect the order."""

    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (1, float(f"{value:.7g}"))
        return (
            (0,)
            if value is None
            else (1, repr(value) if isinstance(value, list | dict) else value)
        )

    return sorted(
        map(tuple, tuples), key=lambda row: [sort_key(value) for value in row]
    )


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows match in order, including duplicates, comparing floats with a small tolerance."""
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert that the result has the same columns and rows as the SQL query, and return the row count."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = connection.sql(sql).to_arrow_table()
    assert (
        actual.column_names == expected.column_names
    ), f"found {actual.column_names}, wanted {expected.column_names}"
    assert_same_rows(rows(actual), rows(expected))
    return expected.num_rows


def run_reference_sql(data_dir: str, name: str) -> pd.DataFrame:
    """Run the named SQL statement in DuckDB against the tables in ``data_dir``."""
    return (
        connect_duckdb(data_dir)
        .sql(render_statement(name))
        .to_arrow_table()
        .to_pandas()
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=2e-9)
    return found == wanted
