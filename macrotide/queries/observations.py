"""Queries for observations at their native frequency: the current view, its history and derived tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from macrotide.jobs import landed
from macrotide.plans import curves, derived, facts, monitor, provenance, vintages
from macrotide.plans.warehouse import Warehouse
from macrotide.queries.common import (
    AS_OF_DATE,
    RUN_DATE,
    load_inputs_with_batches,
    build_table,
    files_in,
    load_holdings,
    load_inputs,
    open_store,
    load_warehouse,
)
from macrotide.session import materialize
from macrotide.sources.raw_folder import RawFolder


def stage_observations(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stage the latest fetched record per series and date with typed columns, quarantining undated records."""
    return build_table(
        spark, data_dir, store, "stage_observations", "quarantined_records"
    )


def stage_prices(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stage the latest downloaded closing price per index and exchange date."""
    return build_table(spark, data_dir, store, "stage_prices")


def stage_metadata(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stage the provider's latest description of each series, quarantining malformed documents."""
    return build_table(spark, data_dir, store, "stage_metadata", "quarantined_metadata")


def merge_landed_batches(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the archive's current view, upsert the landed batches into it, and return each row's merge outcome."""
    warehouse = load_warehouse(spark, data_dir, store)
    table_store = open_store(spark, store)
    files = RawFolder(table_store).not_held(warehouse.inputs["landed_files"])
    return landed.upsert_landed_files(
        landed.write_current_values(warehouse.current_values, table_store),
        files,
        table_store,
    )


def value_provenance(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each current statistic and share price with the endpoint, request, time and checksum of its fetch."""
    archive = (
        load_inputs(spark, data_dir)
        if store is None
        else load_holdings(spark, data_dir, store).tables()
    )
    files = files_in(spark, data_dir, store)
    return provenance.add_value_provenance(
        Warehouse(archive).current_values, files, archive["batch_manifests"]
    )


def derived_series(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the two liquidity series, derived from five inputs on different calendars."""
    return load_warehouse(spark, data_dir, store).derived_series


def formula_series(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Evaluate all configured formulas, and report invalid formulas and inputs without data."""
    inputs = load_inputs_with_batches(spark, data_dir, store)
    entries = inputs["series_entries"]
    formula_inputs = materialize(
        derived.select_formula_inputs(inputs["raw_observations"], entries),
        "formula-inputs",
    )
    open_store(spark, store).write(
        "reports/formula_problems", derived.formula_problems(formula_inputs, entries)
    )
    return derived.formula_series(formula_inputs, entries)


def formula_problems(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the configured formulas that produce no rows, with the reason for each."""
    inputs = load_inputs_with_batches(spark, data_dir, store)
    entries = inputs["series_entries"]
    return derived.formula_problems(
        derived.select_formula_inputs(inputs["raw_observations"], entries), entries
    )


def all_observations(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return all current values, fetched and derived, in long format."""
    return load_warehouse(spark, data_dir, store).all_observations


def observation_facts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build and write the fact table: current and derived values with their recession and display flags."""
    return build_table(spark, data_dir, store, "observation_facts")


def series_dimension(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the series catalog enriched with the provider's latest descriptions."""
    return load_warehouse(spark, data_dir, store).series_dimension


def monthly_resample(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Resample each series to its monthly mean and month-end value."""
    return facts.build_monthly_summaries(
        facts.known_values(load_warehouse(spark, data_dir, store).observations)
    )


def growth_columns(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each value with its year-over-year change, period-over-period change and rebased level."""
    return facts.growth_columns(load_warehouse(spark, data_dir, store).observations)


def change_table(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    store: str | None = None,
) -> DataFrame:
    """Return each series' latest value and its change over 1, 3 and 12 months."""
    return facts.build_change_table(
        load_warehouse(spark, data_dir, store).observations, run_date
    )


def approx_series_caps(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute an outlier-resistant axis cap for each series using approximate medians."""
    return monitor.compute_series_caps(
        load_warehouse(spark, data_dir, store).observations
    )


def complete_days(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the daily yield curve for days on which all six tenors have a value."""
    return load_warehouse(spark, data_dir, store).complete_days


def yield_curve(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each economy's latest yield curve and its snapshots from 6 and 12 months earlier."""
    return load_warehouse(spark, data_dir, store).yield_curve


def yield_curve_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the yield curve on each month's last complete day, and how long it has been inverted."""
    return curves.build_curve_history(
        load_warehouse(spark, data_dir, store).complete_days
    )


def vintage_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build and write the version history of each observation, with each version's validity period."""
    fetched_values = load_warehouse(spark, data_dir, store).fetched_values
    return open_store(spark, store).write(
        "vintage_history", vintages.vintage_history(fetched_values)
    )


def point_in_time_view(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF_DATE,
    store: str | None = None,
) -> DataFrame:
    """Return all statistics as they were known on the ``as_of`` date, alongside their current values."""
    return vintages.build_point_in_time_view(
        load_warehouse(spark, data_dir, store).records, as_of
    )
