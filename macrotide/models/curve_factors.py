"""Principal component analysis of the yield curve, used to validate level and slope as its main factors."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.plans.curves import TENORS
from macrotide.session import create_local_df

_SCHEMA = "component int, tenor_label string, loading double, variance_share double, n_points bigint"


def compute_principal_components(
    daily_curves: DataFrame, n_components: int = 3
) -> DataFrame:
    """Compute the leading components of complete daily curves across all economies, one row per component and tenor.

    Spark aggregates the covariances in a single pass; only the 6 x 6 matrix is decomposed on the
    driver. The result is empty if there are too few days for a full-rank matrix or all yields are constant.
    """
    tenor_cols = list(TENORS)
    pairs = list(combinations_with_replacement(range(len(tenor_cols)), 2))
    n_points, has_variance, covariances = daily_curves.agg(
        F.count("*"),
        F.expr(" or ".join(f"min({name}) < max({name})" for name in tenor_cols)),
        F.array(
            *(F.covar_pop(tenor_cols[row], tenor_cols[column]) for row, column in pairs)
        ),
    ).first()

    rows = []
    if n_points > len(tenor_cols) and has_variance:
        cov_matrix = np.zeros((len(tenor_cols), len(tenor_cols)))
        cov_matrix[np.triu_indices(len(tenor_cols))] = covariances
        variances, eigenvectors = np.linalg.eigh(cov_matrix, UPLO="U")
        for component in range(1, n_components + 1):
            variance_share = float(max(variances[-component], 0.0) / variances.sum())
            loadings = zip(
                TENORS.values(),
                _normalize_sign(eigenvectors[:, -component]).tolist(),
                strict=True,
            )
            rows += [
                (component, tenor.label, loading, variance_share, n_points)
                for tenor, loading in loadings
            ]
    return create_local_df(daily_curves.sparkSession, rows, _SCHEMA)


def _normalize_sign(vector: np.ndarray) -> np.ndarray:
    """Flip the vector's sign if needed so its largest-magnitude entry is positive. Ties use the first such entry."""
    return vector * np.sign(vector[np.argmax(np.abs(vector).round(12))])
