"""Logistic regression for the probability of a recession within a year, pooled across economies."""

from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.operators.sequences import ordered_window
from macrotide.vocabulary import ECONOMY_KEYS

FEATURES = ("spr", "y2ff", "baa", "sloos", "spxgap")
# Monthly level columns from which the features and the label are derived.
LEVELS = ("ff", "y2", "y10", "baa", "sloos", "spx", "rec")
HORIZON_MONTHS = 12
TRAIN_END = date(2010, 1, 1)

_MIN_PROBABILITY = 1e-15


class RecessionModel(NamedTuple):
    """Fitted coefficients. The log-odds of a recession are the intercept plus the weighted sum of the features."""

    intercept: float
    weights: dict[str, float]


def build_labelled_months(panel: DataFrame, train_end: date = TRAIN_END) -> DataFrame:
    """Return the months with no missing features, adding ``label`` and ``split`` columns.

    Labels look twelve months ahead, so the twelve months after training form a ``gap`` split to prevent
    leakage: testing on them would score recessions that already appear in the training labels.
    """
    horizon_window = ordered_window(ECONOMY_KEYS).rowsBetween(1, HORIZON_MONTHS)
    label = F.when(
        F.count("rec").over(horizon_window) == HORIZON_MONTHS,
        F.max(F.expr("int(rec = 1)")).over(horizon_window),
    )
    split = (
        F.when(F.isnull("label"), "unlabelled")
        .when(F.col("month") < train_end, "train")
        .when(F.col("month") < F.add_months(F.lit(train_end), HORIZON_MONTHS), "gap")
        .otherwise("test")
    )
    labelled = panel.select(
        *ECONOMY_KEYS, "month", *FEATURES, *alias_columns(label=label)
    ).dropna(subset=FEATURES)
    return derive_columns(labelled, split=split)


def fit(months: DataFrame) -> RecessionModel | None:
    """Fit an unregularised logistic regression on the training split. Return ``None`` if either class is missing."""
    training = months.filter("split = 'train'")
    if training.select("label").distinct().count() < 2:
        return None
    examples = training.select(
        *alias_columns(
            label="double(label)", features=array_to_vector(F.array(*FEATURES))
        )
    )
    model = LogisticRegression(family="binomial", regParam=0.0, maxIter=200).fit(
        examples
    )
    return RecessionModel(
        model.intercept,
        dict(zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)),
    )


def predict(months: DataFrame, model: RecessionModel | None) -> DataFrame:
    """Predict each month's recession ``probability``, which is null if ``model`` is ``None``."""
    if model is None:
        return derive_columns(months, probability="double(null)").drop(*FEATURES)
    log_odds = sum(
        (F.col(name) * weight for name, weight in model.weights.items()),
        F.lit(model.intercept),
    )
    return derive_columns(months, probability=1 / (1 + F.exp(-log_odds))).drop(
        *FEATURES
    )


def log_loss(predictions: DataFrame) -> DataFrame:
    """Compute the mean log loss for the train and test splits."""
    likelihood = F.greatest(
        F.expr("if(label = 1, probability, 1 - probability)"), F.lit(_MIN_PROBABILITY)
    )
    scored = predictions.filter(
        "split in ('train', 'test') and probability is not null"
    )
    return scored.groupBy("split").agg(
        *alias_columns(n_months="count(*)", log_loss=F.avg(-F.log(likelihood)))
    )
