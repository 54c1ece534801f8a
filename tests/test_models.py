"""Tests for model fitting on degenerate training data."""

import random

import pytest

from macrotide.models import recession
from macrotide.models.curve_factors import compute_principal_components
from macrotide.models.long_yield import impute_missing_yields
from macrotide.models.macro_states import cluster_months
from macrotide.plans.curves import TENORS
from macrotide.plans.warehouse import Warehouse
from tests.inputs import record
from tests.support import month, rows

LABELLED_SCHEMA = "label int, split string, spr double, y2ff double, baa double, sloos double, spxgap double"
CURVES_SCHEMA = ", ".join(f"{name} double" for name in TENORS)


def test_recession_model_predicts_null_when_training_data_has_one_class(frame):
    labelled_df = frame(
        LABELLED_SCHEMA,
        [(0, "train", *[1.0] * 5), (0, "train", *[2.0] * 5), (1, "test", *[3.0] * 5)],
    )
    assert (
        rows(recession.predict(labelled_df, recession.fit(labelled_df)), "probability")
        == [(None,)] * 3
    )


def test_recession_model_handles_separable_constant_and_duplicate_features(frame):
    rng = random.Random(9)
    spreads = [rng.gauss(0, 1) for _ in range(200)]
    labelled_df = frame(
        LABELLED_SCHEMA,
        [
            (int(spr < 0), "train", spr, spr, 5.0, rng.random() * 1e6, 0.0)
            for spr in spreads
        ],
    )
    [(loss,)] = rows(
        recession.log_loss(recession.predict(labelled_df, recession.fit(labelled_df))),
        "log_loss",
    )
    assert loss < 0.001


@pytest.mark.parametrize("levels", [range(6), [0.1] * 20])
def test_pca_is_empty_for_too_few_days_or_constant_curves(frame, levels):
    assert compute_principal_components(
        frame(CURVES_SCHEMA, [(float(level),) * 6 for level in levels])
    ).isEmpty()


def test_parallel_shifts_produce_a_single_level_factor(frame):
    factors_df = compute_principal_components(
        frame(CURVES_SCHEMA, [(float(level),) * 6 for level in range(7)])
    )
    assert (
        rows(factors_df.filter("component = 1"), "loading", "variance_share")
        == [pytest.approx((6**-0.5, 1))] * 6
    )


def test_clustering_finds_four_macro_states_with_single_phase_and_constant_features(
    frame,
):
    schema = "economy_id int, month date, season string, phase string, lvl double, slp double, eq6 double, dsp6 double"
    regime_df = frame(
        schema,
        [(1, month(n), None, "riskon", 0.1, 0.1, float(n % 4), 0.1) for n in range(12)],
    )
    assignments = rows(cluster_months(regime_df).months, "cluster", "distance")
    assert assignments == [
        pytest.approx((cluster, 0), abs=1e-9) for cluster in range(4) for _ in range(3)
    ]


def test_long_yield_imputation_requires_enough_days_and_a_unique_fit(inputs):
    y10_by_economy = {
        1: lambda n: n * n % 7,
        2: lambda n: 0.3 * n + 0.1,
        3: lambda n: 1.1,
        4: lambda n: n * n % 7,
    }
    records = []
    for economy_id, y10 in y10_by_economy.items():
        for n in range(30 if economy_id == 4 else 31):
            yields = {
                "DGS2": n / 10,
                "DGS10": y10(n),
                "DGS30": 1 + 2 * y10(n) - n / 10 if n else ".",
            }
            records += [
                record(series_id, month(n), value, economy_id=economy_id)
                for series_id, value in yields.items()
            ]
    [(economy_id, day, estimate, rmse, n_train)] = rows(
        impute_missing_yields(Warehouse(inputs(raw_observations=records)).observations)
    )
    assert (economy_id, day, round(estimate, 9), round(rmse, 9), n_train) == (
        1,
        month(0),
        1,
        0,
        30,
    )
