"""Impute missing countries with a decision list, using the highest-confidence matching rule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    lower,
    min_by,
    struct,
    substring,
    trim,
    xxhash64,
)

from veilmart.functions.masks import email_provider
from veilmart.functions.text import comparable_phone
from veilmart.learning.training import assign_split
from veilmart.load.screening import deduplicate_records
from veilmart.operators.joins import salted_join
from veilmart.storage import leaves_only_result, materialize

# Number of leading digits needed to cover a country code and an area code.
DIALLING_PREFIX_LENGTH = 6


def clues() -> Column:
    """Return the country prediction features, hashed so that the model stores no addresses."""
    features = {
        "city": lower(trim("address.city")),
        "zipcode": substring("address.zipcode", 1, 2),
        "phone": substring(comparable_phone(col("phone")), 1, DIALLING_PREFIX_LENGTH),
        "host": lower(email_provider(col("email"))),
    }
    return array(*[xxhash64(lit(name), value) for name, value in features.items()])


def fit_country_rules(train_df: DataFrame) -> DataFrame:
    """Return the most frequent country and its ``confidence`` for each feature hash (``clue``).

    Confidence is the country's relative frequency, smoothed so that a feature seen only once or
    twice does not outrank one with high support.
    """
    counts = train_df.select(explode("clues").alias("clue"), "country")
    counts = counts.groupBy("clue", "country").count()
    top_country = min_by("country", struct(-col("count"), "country"))
    confidence = (F.max("count") - 0.5) / (F.sum("count") + 2)
    return counts.groupBy("clue").agg(
        top_country.alias("country"), confidence.alias("confidence")
    )


@leaves_only_result
def propose_countries(records: DataFrame) -> DataFrame:
    """Return a ``predicted_country`` for each record in the ``missing`` or ``test`` split.

    Records that match no rule fall back to the most frequent country in the training set.
    """
    country = col("address.country")
    split = assign_split(col("seq"), coalesce(country, lit("")) == "", "missing")
    examples = deduplicate_records(
        records, split.alias("split"), country, clues().alias("clues")
    )
    examples = materialize(examples, "examples")
    train_df = examples.filter(col("split") == "train")
    rules = materialize(fit_country_rules(train_df), "rules")
    default_rule = fit_country_rules(
        train_df.withColumn("clues", array(lit(0)))
    ).first()
    default_rule = (
        default_rule.asDict() if default_rule else {"country": None, "confidence": 0.0}
    )

    inference_df = examples.filter(col("split") != "train")
    inference_df = inference_df.select("seq", "split", explode("clues").alias("clue"))
    candidates = salted_join(
        inference_df, rules, ["clue"], "left", spread_by="seq"
    ).groupBy("seq", "split")
    return candidates.agg(F.max(struct("confidence", "country")).alias("best")).select(
        "seq",
        "split",
        coalesce("best.country", lit(default_rule["country"])).alias(
            "predicted_country"
        ),
        coalesce("best.confidence", lit(default_rule["confidence"])).alias(
            "confidence"
        ),
    )
