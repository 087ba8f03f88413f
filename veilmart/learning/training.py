"""Shared training utilities: train/test splitting and count-weighted logistic regression."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    exp,
    greatest,
    least,
    lit,
    when,
)

from veilmart.operators.reshape import explode_rows

HOLDOUT_MODULUS = 5
_REG_PARAM = 1e-4
# Clipping bound: beyond this, probabilities are indistinguishable from 0 or 1.
_MAX_LOG_ODDS = 20.0


def assign_split(
    row_id: Column, is_unlabelled: Column, unlabelled_split: str
) -> Column:
    """Assign rows to ``test`` or ``train`` by id, and unlabelled rows to ``unlabelled_split``."""
    return (
        when(is_unlabelled, unlabelled_split)
        .when(row_id % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability strictly between 0 and 1 using a clipped sigmoid."""
    clipped = greatest(least(log_odds, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS))
    return 1 / (1 + exp(-clipped))


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model that scores rows with native column expressions."""

    intercept: float
    weights: Mapping[str, float]

    def log_odds(self, features: Mapping[str, Column]) -> Column:
        """Compute each row's log-odds from the feature expressions used in training."""
        terms = (
            features[name].cast("double") * weight
            for name, weight in self.weights.items()
        )
        return sum(terms, lit(self.intercept))


def fit_logistic(examples: DataFrame, features: Mapping[str, Column]) -> LogisticModel:
    """Fit logistic regression on distinct examples with a boolean ``label`` and a ``count`` weight.

    Each solver iteration then scales with the number of distinct examples, not the raw row count.
    """
    vector = array(*[feature.cast("double") for feature in features.values()])
    observed = examples.select(
        vector.alias("features"), "label", col("count").cast("double")
    )
    # Pseudo-counts for both labels at the all-zeros and all-ones feature vectors keep the solution
    # finite and unique even when a label or a feature never occurs.
    prior = [
        {
            "features": array_repeat(lit(value), len(features)),
            "label": label,
            "count": 0.25,
        }
        for value in (0.0, 1.0)
        for label in (False, True)
    ]
    prior = examples.sparkSession.range(1, numPartitions=1).select(explode_rows(prior))
    # Sort so that floating-point sums, and hence solver steps, do not depend on input row order.
    ordered = observed.unionByName(prior).orderBy(*observed.columns)
    training = ordered.withColumns(
        {
            "features": array_to_vector(col("features")),
            "label": col("label").cast("double"),
        }
    )
    model = LogisticRegression(
        weightCol="count", regParam=_REG_PARAM, standardization=False, tol=1e-4
    ).fit(training)
    weights = model.coefficients.toArray().tolist()
    return LogisticModel(model.intercept, dict(zip(features, weights)))
