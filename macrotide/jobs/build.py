"""Build the warehouse tables and run their data quality tests."""

from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from macrotide.functions.columns import alias_columns
from macrotide.operators.reshaping import union_all
from macrotide.plans.layout import Layout
from macrotide.plans.rules import RULE_FIELDS
from macrotide.plans.warehouse import MARTS, QUARANTINE_TABLES, TABLES, create_warehouse
from macrotide.quality import suite
from macrotide.session import run_concurrently, get_observed_metrics, create_local_df
from macrotide.settings import (
    DEFAULT_SIGNALS,
    DEFAULT_TIMELINE,
    SignalSettings,
    Timeline,
)
from macrotide.sources.inputs import Inputs
from macrotide.sources.store import TableStore
from macrotide.vocabulary import ECONOMY_KEYS

LOOKUP_TABLES = ("series_catalog", *RULE_FIELDS)
# Maps each test failure table to the tables whose failing rows it stores.
TEST_TABLES = {
    "test_failures/rule_tables": tuple(RULE_FIELDS),
    **{f"test_failures/{table}": (table,) for table in ("observations", *MARTS)},
}
TABLE_SORT_KEYS = {"stance_episodes": (*ECONOMY_KEYS, "start_month")}
_TEST_TABLE_ALIASES = {"stage_observations": "observations"}
# Dates are sorted within each series, so delta encoding is far more compact than dictionary encoding.
_DELTA_DATE_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#observation_date": "false",
}


class WarehouseBuild:
    """A single build that writes a new version of each warehouse table.

    Tables and tests run concurrently, each waiting only for its upstream tables. Row-level test failures are
    counted while a table is written, so a second scan is needed only if there are any.

    Args:
        tables: The tables to persist. Other tables are computed on demand.
        files, given, earlier, layout: See ``create_warehouse``.
    """

    def __init__(
        self,
        inputs: Inputs,
        store: TableStore,
        settings: SignalSettings = DEFAULT_SIGNALS,
        timeline: Timeline = DEFAULT_TIMELINE,
        *,
        tables: Collection[str] = (*TABLES, *LOOKUP_TABLES, *QUARANTINE_TABLES),
        files: Callable[[], DataFrame] | None = None,
        given: Mapping[str, DataFrame] | None = None,
        earlier: Mapping[str, DataFrame] | None = None,
        layout: Layout | None = None,
    ):
        self.store = store
        self.tables = tables
        warehouse_kwargs = {
            "stored": tables,
            "given": given,
            "earlier": earlier,
            "layout": layout,
        }
        self.warehouse = create_warehouse(
            inputs, files, settings, timeline, write=self._write, **warehouse_kwargs
        )
        self._observations: dict[str, Observation] = {}

    def run(self) -> None:
        """Build and write the tables concurrently."""
        run_concurrently(
            self.store.spark,
            *(partial(self.warehouse.table, name) for name in self.tables),
        )

    def test(self, name: str, run_date: date) -> DataFrame:
        """Run the tests for one of the ``TEST_TABLES`` and write the failing rows to it."""

        def find_failures(table: str) -> DataFrame:
            return suite.failures_in(
                self.warehouse,
                table,
                run_date,
                self.metrics(table).get("n_faulty") == 0,
            )

        return self._save(name, union_all(map(find_failures, TEST_TABLES[name])))

    def metrics(self, table: str) -> dict[str, int]:
        """Return the ``n_rows`` and ``n_faulty`` observed while writing a table, or an empty dict if not observed."""
        self.warehouse.table(table)
        return (
            get_observed_metrics(self._observations[table])
            if table in self._observations
            else {}
        )

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        return self._save(name, self._observed(name, df))

    def _observed(self, name: str, df: DataFrame) -> DataFrame:
        table = _TEST_TABLE_ALIASES.get(name, name)
        observation = self._observations[table] = Observation()
        return df.observe(
            observation,
            *alias_columns(
                n_rows="count(1)", n_faulty=F.count_if(suite.is_invalid_row(table))
            ),
        )

    def _save(self, name: str, df: DataFrame) -> DataFrame:
        return self.store.write(
            name, df, TABLE_SORT_KEYS.get(name, ()), None, encodings(df.columns)
        )


def encodings(columns: Collection[str]) -> Mapping[str, str]:
    """Return the Parquet writer options for a warehouse table with these columns."""
    return _DELTA_DATE_ENCODING_OPTIONS if "observation_date" in columns else {}


def compute_table_sizes(
    dfs_by_table: Mapping[str, DataFrame], tables: Collection[str] = TABLES
) -> DataFrame:
    """Count the rows and economies in each table, including empty tables."""
    counts_df = count_rows_per_economy(dfs_by_table, tables)
    sizes_df = counts_df.groupBy("table_name").agg(
        *alias_columns(n_rows="sum(n_rows)", n_economies="count(economy_id)")
    )
    table_names_df = create_local_df(
        counts_df.sparkSession, [(name,) for name in tables], "table_name string"
    )
    return table_names_df.join(sizes_df, "table_name", "left").fillna(0)


def count_rows_per_economy(
    dfs_by_table: Mapping[str, DataFrame], tables: Collection[str] = TABLES
) -> DataFrame:
    """Return ``n_rows`` per ``table_name`` and economy, omitting combinations with no rows."""
    keys_df = union_all(
        dfs_by_table[name].select(F.lit(name).alias("table_name"), *ECONOMY_KEYS)
        for name in tables
    )
    return keys_df.groupBy("table_name", *ECONOMY_KEYS).agg(
        *alias_columns(n_rows="count(*)")
    )
