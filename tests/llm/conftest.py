"""Fixtures for the corpus operator tests."""

import re
from collections.abc import Callable, Iterable, Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.llm.pieces import PieceModel
from macrotide.llm.queries import PIECE_MODEL
from tests.llm.corpus import DOCS_SCHEMA
from tests.support import get_sample_dir

# Column names that the operators use internally for intermediate results.
INTERNAL_COLUMN_NAMES = (
    "key",
    "found",
    "Value",
    "row",
    "data",
    "words",
    "start",
    "home",
    "word",
    "n",
    "origin",
    "file",
)


@pytest.fixture
def numbered(frame) -> Callable[[Iterable], DataFrame]:
    """Return a factory that builds a documents DataFrame from texts, with sequential IDs starting at 0."""
    return lambda texts: frame(DOCS_SCHEMA, enumerate(texts)).repartition(3)


@pytest.fixture
def carries_extra_columns() -> Callable[[DataFrame, Callable], bool]:
    """Return a check that an operator outputs rows and preserves input columns named like its internal columns."""

    def check(df: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> bool:
        result = operator(
            df.withColumns({name: F.lit(name) for name in INTERNAL_COLUMN_NAMES})
        )
        return {
            tuple(row) for row in result.select(*INTERNAL_COLUMN_NAMES).collect()
        } == {INTERNAL_COLUMN_NAMES}

    return check


@pytest.fixture
def runs_no_python(spark) -> Iterator[None]:
    """Fail the test if any physical plan it executes, including those of materialized steps, uses Python."""

    def get_recent_plans() -> dict[int, str]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        recent = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(100)
            .toList()
        )
        executions = map(recent.apply, range(recent.size()))
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    last_execution_id = max(get_recent_plans(), default=-1)
    yield
    new_plans = [
        plan
        for execution_id, plan in get_recent_plans().items()
        if execution_id > last_execution_id
    ]
    assert len(new_plans) > 1 and not any(
        re.search("Python|Arrow|Pandas|ExistingRDD", plan) for plan in new_plans
    )


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel.load(PIECE_MODEL)
