"""Train the models and save them under ``models/``."""

from pyspark.sql import DataFrame

from macrotide.models import recession
from macrotide.models.macro_states import cluster_months
from macrotide.session import materialize, create_local_df
from macrotide.sources.store import TableStore


def train_macro_states(regime_df: DataFrame, store: TableStore) -> DataFrame:
    """Cluster the months, save the centroids and feature scaling, and return the cluster assignments."""
    clustering = cluster_months(regime_df)
    store.write("models/macro_states", clustering.model)
    return clustering.months


def train_recession_model(panel_df: DataFrame, store: TableStore) -> DataFrame:
    """Fit the recession model, save its weights and train/test log loss, and return its predictions."""
    labelled_df = materialize(
        recession.build_labelled_months(panel_df), "recession-months"
    )
    model = recession.fit(labelled_df)
    predictions_df = recession.predict(labelled_df, model)
    weights = [("intercept", model.intercept), *model.weights.items()] if model else []
    store.write_all(
        {
            "models/recession": create_local_df(
                store.spark, weights, "term string, weight double"
            ),
            "reports/recession_log_loss": recession.log_loss(predictions_df),
        }
    )
    return predictions_df
