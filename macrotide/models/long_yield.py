"""Imputation of missing thirty-year yields, where gaps can span years."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns
from macrotide.operators.reshaping import pivot_series
from macrotide.plans.curves import TENORS
from macrotide.vocabulary import ECONOMY_KEYS

MIN_TRAINING_DAYS = 30
# The two regressors are treated as collinear when 1 - r^2 between them does not exceed this threshold.
_COLLINEARITY_TOLERANCE = 1e-12


def impute_missing_yields(observations: DataFrame) -> DataFrame:
    """Estimate missing thirty-year yields with a per-economy regression on the two- and ten-year yields.

    With two regressors, least squares has a closed-form solution in terms of the covariances, so
    all economies are fitted at once using window aggregates over a single partitioning.
    """
    tenors = {name: TENORS[name].series_id for name in ("y2", "y10", "y30")}
    daily_yields = pivot_series(observations, ECONOMY_KEYS, tenors).dropna(
        subset=["y2", "y10"]
    )
    economy_window = Window.partitionBy(*ECONOMY_KEYS)

    training = derive_columns(
        daily_yields, a="nvl2(y30, y2, null)", b="nvl2(y30, y10, null)", y="y30"
    )
    moments = {
        "n_train": F.count("y"),
        **{f"mean_{name}": F.avg(name) for name in "aby"},
        **{
            f"s_{left}{right}": F.covar_pop(left, right)
            for left, right in ("aa", "bb", "ab", "ay", "by")
        },
    }
    with_moments = derive_columns(
        training,
        {name: moment.over(economy_window) for name, moment in moments.items()},
    )
    solvable = derive_columns(
        with_moments, determinant="s_aa * s_bb - s_ab * s_ab"
    ).filter(
        (F.col("n_train") >= MIN_TRAINING_DAYS)
        & (F.col("determinant") > F.expr("s_aa * s_bb") * _COLLINEARITY_TOLERANCE)
    )
    fitted = derive_columns(
        solvable,
        estimate="""mean_y + (y2 - mean_a) * try_divide(s_ay * s_bb - s_by * s_ab, determinant)
                           + (y10 - mean_b) * try_divide(s_by * s_aa - s_ay * s_ab, determinant)""",
    )
    scored = derive_columns(
        fitted, rmse=F.sqrt(F.avg(F.expr("pow(y - estimate, 2)")).over(economy_window))
    )
    return scored.filter("y is null").select(
        *ECONOMY_KEYS, "observation_date", "estimate", "rmse", "n_train"
    )
