"""Propensity model for email provider usage, with age and country as the only predictors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from veilmart.functions.ages import MAX_AGE, MIN_AGE
from veilmart.learning.training import fit_logistic, probability, assign_split
from veilmart.models.staging import stage, uses_provider
from veilmart.operators.joins import salted_join
from veilmart.settings import Settings
from veilmart.storage import materialize

# L2 penalty that shrinks country effects towards 0, worth about 50 average observations.
COUNTRY_SHRINKAGE = 10.0


def score_provider_propensity(persons: DataFrame, settings: Settings) -> DataFrame:
    """Return each staged person's ``split`` and ``probability``, including ``unknown`` providers.

    The log-odds are quadratic in age plus a country effect. The effect is estimated with one
    penalised Newton step from the age-only model, so rare or unseen countries stay close to it.
    """
    is_unknown = coalesce("email_provider", lit("")) == ""
    split = assign_split(col("id"), is_unknown, "unknown")
    staged = stage(persons, "id", "age").withColumn("split", split)
    training = staged.filter(col("split") == "train")
    label_counts = training.groupBy(
        "country", "age", uses_provider(settings).alias("label")
    ).count()
    label_counts = materialize(label_counts, "cells")

    by_age = label_counts.groupBy("age", "label").agg(F.sum("count").alias("count"))
    age_log_odds = fit_logistic(by_age, _build_age_features()).log_odds(
        _build_age_features()
    )
    expected = probability(age_log_odds)
    count = col("count")
    gradient = F.sum(count * (col("label").cast("int") - expected))
    fisher_information = F.sum(count * expected * (1 - expected))
    effect = gradient / (fisher_information + COUNTRY_SHRINKAGE)
    effects = label_counts.groupBy("country").agg(effect.alias("effect"))

    scored = salted_join(
        staged, effects, ["country"], "left", spread_by="id", null_safe=True
    )
    log_odds = age_log_odds + coalesce("effect", lit(0.0))
    return scored.select("id", "split", probability(log_odds).alias("probability"))


def _build_age_features() -> dict[str, Column]:
    scaled = (2 * col("age") - (MIN_AGE + MAX_AGE)) / (MAX_AGE - MIN_AGE)
    return {"age": scaled, "age_squared": scaled * scaled}
