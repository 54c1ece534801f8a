"""Shared pytest fixtures."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from macrotide.queries.registry import all_queries
from macrotide.session import create_local_df
from macrotide.sources.inputs import ParquetInputs
from macrotide.sources.store import TableStore
from tests.awkward import build_edge_case_tables
from tests.support import create_local_session, get_sample_dir, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_local_session(tmp_path_factory.mktemp("catalog"))
    yield session
    session.stop()


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows=(): create_local_df(spark, list(rows), schema)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> TableStore:
    return TableStore(spark, tmp_path / "store")


@pytest.fixture
def small_files(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small test data is not written to a single file."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


class _DataDirs(dict):
    """Resolves the sample data directory lazily, so that tests on synthetic data can run without it."""

    def __missing__(self, name: str) -> str:
        return {"sample": get_sample_dir("sf0.001")}[name]


@pytest.fixture(scope="session")
def data_dirs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return the input directories of the sample, edge-case and empty datasets."""
    return _DataDirs(
        awkward=write_inputs(
            tmp_path_factory.mktemp("awkward"), build_edge_case_tables()
        ),
        empty=write_inputs(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture
def inputs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., ParquetInputs]:
    """Return a factory that builds input tables from rows keyed by table name. Omitted tables are empty."""
    return lambda **tables: ParquetInputs(
        spark, write_inputs(tmp_path_factory.mktemp("inputs"), tables)
    )


@pytest.fixture(scope="session")
def started_queries() -> dict[tuple, Future]:
    """Cache futures by (query, dataset) for the session, so that a case shared by several modules runs once."""
    return {}


@pytest.fixture(scope="module")
def running_queries(
    request,
    spark: SparkSession,
    data_dirs: dict[str, str],
    started_queries: dict[tuple, Future],
) -> Iterator[dict[tuple, Future]]:
    """Run the queries of the module's selected tests concurrently, since planning time dominates on small data."""

    def run_query(query: str, data: str) -> pa.Table:
        return all_queries()[query](spark, data_dirs[data]).toArrow()

    test_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(max_workers=6)
    for case in ((params["query"], params["data"]) for params in test_params):
        if case not in started_queries or started_queries[case].cancelled():
            started_queries[case] = pool.submit(run_query, *case)
    yield started_queries
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries: dict[tuple, Future], query: str, data: str) -> pa.Table:
    """Return the result of running ``query`` on the dataset named by ``data``."""
    return running_queries[query, data].result()


@pytest.fixture
def data_dir(data_dirs: dict[str, str], data: str) -> str:
    return data_dirs[data]
