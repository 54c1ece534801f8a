"""Data quality checks. Queries prefixed with ``check_`` return only violations, so valid input returns no rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from macrotide.plans.metadata import get_description_history
from macrotide.quality import configuration, deliveries, expectations, records, series
from macrotide.queries.common import (
    RUN_DATE,
    load_inputs_with_batches,
    files_in,
    load_inputs,
    load_warehouse,
)


def check_required_values(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return series with null, missing or unparseable fields, and when the problem first appeared."""
    return records.count_field_problems(
        load_inputs_with_batches(spark, data_dir, store)["raw_observations"]
    )


def check_repeated_keys(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return dates that are duplicated within a batch, and whether their values conflict."""
    return records.find_duplicate_dates(
        load_inputs_with_batches(spark, data_dir, store)["raw_observations"]
    )


def check_date_order(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return records whose dates are inconsistent with each other or with the fetch date."""
    return records.find_inconsistent_dates(
        load_inputs_with_batches(spark, data_dir, store)["raw_observations"]
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return configuration entries with an unknown list, pillar, frequency or cadence."""
    return configuration.find_unaccepted_values(
        load_inputs(spark, data_dir)["series_entries"]
    )


def check_orphan_series(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return series that have facts but no catalog row."""
    warehouse = load_warehouse(spark, data_dir, store)
    raw_df = warehouse.inputs["raw_observations"]
    return series.orphan_series(
        raw_df, warehouse.derived_series, warehouse.series_catalog
    )


def check_future_observations(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    store: str | None = None,
) -> DataFrame:
    """Return series with facts dated after the run date."""
    return series.future_dated(
        load_warehouse(spark, data_dir, store).all_observations, run_date
    )


def check_month_gaps(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return monthly or higher-frequency series with entire months missing."""
    warehouse = load_warehouse(spark, data_dir, store)
    return series.month_gaps(warehouse.observations, warehouse.inputs["series_entries"])


def check_mixed_units(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return series whose current view mixes values fetched in different units."""
    inputs = load_inputs_with_batches(spark, data_dir, store)
    return series.mixed_units(
        inputs["raw_observations"], get_description_history(inputs["series_metadata"])
    )


def check_expected_labels(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return months whose computed label differs from the analyst's expected label."""
    warehouse = load_warehouse(spark, data_dir, store)
    return expectations.find_label_mismatches(
        warehouse.regime, warehouse.inputs["marked_periods"]
    )


def check_untested_periods(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return analyst-marked periods that cover no month in their economy's calendar, and so can never fail."""
    warehouse = load_warehouse(spark, data_dir, store)
    return expectations.find_untested_periods(
        warehouse.monthly_levels({}), warehouse.inputs["marked_periods"]
    )


def series_coverage(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    store: str | None = None,
) -> DataFrame:
    """Return the first and last observation of each configured series."""
    warehouse = load_warehouse(spark, data_dir, store)
    return series.coverage(warehouse.fetch_targets, warehouse.current_values, run_date)


def metadata_changes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the history of changes to each series' title, units, frequency or seasonal adjustment."""
    return series.description_changes(
        get_description_history(
            load_inputs_with_batches(spark, data_dir, store)["series_metadata"]
        )
    )


def audit_landed_files(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Validate each landed batch against its manifest: both files exist, and checksums and record counts match."""
    return deliveries.audit_files(files_in(spark, data_dir, store))


def reconcile_manifests(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Reconcile each archived batch's record count with its manifest."""
    inputs = load_inputs_with_batches(spark, data_dir, store)
    return deliveries.reconcile_counts(
        inputs["raw_observations"], inputs["batch_manifests"]
    )


def series_needing_backfill(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return series that have never had a full-history fetch, and how much history is missing."""
    warehouse = load_warehouse(spark, data_dir, store)
    return deliveries.never_fetched_in_full(
        warehouse.inputs["batch_manifests"], warehouse.records
    )


def withdrawn_observations(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return values still in the current view for dates that the provider no longer delivers."""
    warehouse = load_warehouse(spark, data_dir, store)
    return deliveries.withdrawn_observations(
        warehouse.inputs["batch_manifests"], warehouse.records
    )
