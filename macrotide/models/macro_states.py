"""K-means clustering of both cycles' features into four macro states, for comparison with the rule-based labels."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import alias_columns
from macrotide.operators.clustering import k_means
from macrotide.session import materialize, create_local_df
from macrotide.vocabulary import CYCLES, ECONOMY_KEYS

FEATURES = ("lvl", "slp", "eq6", "dsp6")
# Monthly level columns from which the features, season and phase are derived.
LEVELS = ("ff", "y10", "spx", "baa")


class MacroStates(NamedTuple):
    """Monthly cluster assignments and the fitted model, which has one row per cluster and feature."""

    months: DataFrame
    model: DataFrame


def cluster_months(regime: DataFrame) -> MacroStates:
    """Cluster the months of all economies on their standardised features.

    K-means is initialised from the credit phases, so the within-cluster variance is no higher than that of the phases.
    """
    complete_rows = regime.select(
        *ECONOMY_KEYS, "month", "season", "phase", *FEATURES
    ).dropna(subset=FEATURES)
    months = materialize(complete_rows, "macro-states")
    moments = {
        name: f"struct(avg({name}) as mean, if(min({name}) < max({name}), stddev_pop({name}), 0) as deviation)"
        for name in FEATURES
    }
    feature_stats = months.agg(*alias_columns(moments)).first().asDict()
    standardised = months.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in feature_stats.items()
        }
    )

    phases = CYCLES["phase"]
    phase_index = F.array_position(F.lit(list(phases)), F.col("phase")) - 1
    clustered, centroids = k_means(
        standardised, FEATURES, len(phases), initial=phase_index
    )
    model = create_local_df(
        regime.sparkSession,
        [
            (cluster, name, value, *feature_stats[name])
            for cluster, centroid in centroids.items()
            for name, value in zip(FEATURES, centroid, strict=True)
        ],
        "cluster int, feature string, centre double, feature_mean double, feature_deviation double",
    )
    return MacroStates(clustered.drop(*FEATURES), model)
