"""Shared helpers for the named queries: default dates, input loading and output storage.

Every query that writes output accepts ``store``, the root directory that later jobs read from. Checks, signals and
studies accept it too, in which case they include its archived, backfilled and landed batches and read its built tables.
If signal settings are omitted, the store's settings are used, falling back to the defaults.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from macrotide.jobs.holdings import Holdings
from macrotide.jobs.update import build_tables
from macrotide.plans.warehouse import Warehouse
from macrotide.session import apply_defaults, new_scratch_path
from macrotide.settings import DEFAULT_SIGNALS, SignalSettings
from macrotide.sources.inputs import Inputs, ParquetInputs
from macrotide.sources.raw_folder import RawFolder
from macrotide.sources.store import TableStore

# Default run date (treated as today) and default as-of date for point-in-time queries.
RUN_DATE = date(2026, 7, 2)
AS_OF_DATE = date(2026, 3, 31)
# Date of the most recent share price download.
PRICE_RUN_DATE = date(2026, 6, 26)


def load_inputs(spark: SparkSession, data_dir: str) -> ParquetInputs:
    """Load the input tables from ``data_dir``."""
    return ParquetInputs(apply_defaults(spark), data_dir)


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    settings: SignalSettings | None = None,
) -> Warehouse:
    """Load the warehouse as lazy plans over the input tables, or from ``store`` if given."""
    if store is None:
        return Warehouse(load_inputs(spark, data_dir), settings or DEFAULT_SIGNALS)
    return load_holdings(spark, data_dir, store).warehouse(settings)


def load_inputs_with_batches(
    spark: SparkSession, data_dir: str, store: str | None
) -> Inputs:
    """Load the input tables, including all statistics batches in ``store``."""
    return load_warehouse(spark, data_dir, store).inputs


def files_in(spark: SparkSession, data_dir: str, store: str | None) -> DataFrame:
    """Return the landed files from ``data_dir``, plus those in the store's raw folder if a store is given."""
    input_files = load_inputs(spark, data_dir)["landed_files"]
    return (
        input_files
        if store is None
        else RawFolder(open_store(spark, store)).files(input_files)
    )


def load_holdings(spark: SparkSession, data_dir: str, store: str | None) -> Holdings:
    """Load the sources for a warehouse build: the input tables and the table store."""
    return Holdings(load_inputs(spark, data_dir), open_store(spark, store))


def open_store(spark: SparkSession, root: str | None) -> TableStore:
    """Open the store at ``root``, or an empty, isolated store in the shared scratch directory if it is None."""
    return TableStore(spark, new_scratch_path(spark, "query") if root is None else root)


def build_table(
    spark: SparkSession,
    data_dir: str,
    store: str | None,
    *tables: str,
    settings: SignalSettings | None = None
) -> DataFrame:
    """Build and write the given warehouse tables, and return the first one as read back from the store."""
    return build_tables(load_holdings(spark, data_dir, store), tables, settings)[
        tables[0]
    ]
