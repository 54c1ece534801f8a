"""Queries that fit models to the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from macrotide.jobs import training
from macrotide.models import curve_factors, long_yield, macro_states, outlook, recession
from macrotide.queries.common import open_store, load_warehouse


def state_outlook(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Forecast each economy's season, phase and stance probabilities 1, 6, 12 and 60 months ahead."""
    return outlook.state_outlook(load_warehouse(spark, data_dir, store).regime)


def macro_state_clusters(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each month's macro state cluster alongside its rule-based season and phase."""
    regime = (
        load_warehouse(spark, data_dir, store).reading_only(*macro_states.LEVELS).regime
    )
    return training.train_macro_states(regime, open_store(spark, store))


def recession_probability(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Predict each month's probability of a recession within a year, using a model trained on prior years."""
    panel = (
        load_warehouse(spark, data_dir, store)
        .reading_only(*recession.LEVELS)
        .monthly_panel
    )
    return training.train_recession_model(panel, open_store(spark, store))


def yield_curve_factors(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute the first three principal components of the yield curve."""
    return curve_factors.compute_principal_components(
        load_warehouse(spark, data_dir, store).complete_days
    )


def fill_missing_long_yield(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Impute missing 30-year yields using a per-economy regression."""
    return long_yield.impute_missing_yields(
        load_warehouse(spark, data_dir, store).observations
    )
