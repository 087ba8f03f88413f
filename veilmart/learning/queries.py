"""Queries that train a model on a dataset directory and score the same dataset."""

from pyspark.sql import DataFrame, SparkSession

from veilmart.learning.anomalies import score_loads
from veilmart.learning.country import propose_countries
from veilmart.learning.matching import score_pairs
from veilmart.learning.propensity import score_provider_propensity
from veilmart.settings import Settings
from veilmart.sources.dataset import read_table, read_tables


def learn_gmail_propensity(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Predict each staged person's probability of using the provider from age and country.

    This gives an expected value for persons whose provider is ``unknown``. Rows whose ``split``
    is ``test`` are held out from training for model evaluation.
    """
    settings = settings or Settings.from_environment()
    return score_provider_propensity(read_table(spark, data_dir, "persons"), settings)


def learn_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the missing country of raw records from their other fields.

    These records would fail the not-null test. Held-out records are also scored, with ``split``
    set to ``test``, so that prediction accuracy can be measured.
    """
    return propose_countries(read_table(spark, data_dir, "raw_persons"))


def learn_duplicate_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each candidate pair of raw records refers to the same person.

    The model is trained on labelled pairs and classifies the unreviewed ones. One fifth of the
    labelled pairs are held out as ``test``.
    """
    return score_pairs(*read_tables(spark, data_dir, "match_labels", "raw_persons"))


def detect_anomalous_loads(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Score each load's deviation from a typical load and report the reasons for anomalies.

    ``score`` is in standard deviations. ``reasons`` lists the metrics (size, error rates or
    provider mix) that caused the load to be flagged as ``is_anomalous``.
    """
    settings = settings or Settings.from_environment()
    return score_loads(read_table(spark, data_dir, "raw_persons"), settings)
