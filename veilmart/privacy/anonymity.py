"""Re-identification risk metrics and k-anonymous generalization for masked persons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from veilmart.functions.ages import age_bucket, is_staged_age
from veilmart.functions.numbers import sum_or_zero
from veilmart.operators.reshape import union_by_name

QUASI_IDENTIFIERS = ("age", "country", "email_provider", "masked_zipcode")
MIN_GROUP_SIZE = 5

# Grouping columns for each generalization level, most specific first.
GENERALIZATION_LEVELS = (
    QUASI_IDENTIFIERS,
    ("age", "country", "email_provider"),
    ("age_group", "country", "email_provider"),
    ("age_group", "country"),
    ("age_group",),
)


def risk_by_country(persons: DataFrame, min_size: int = MIN_GROUP_SIZE) -> DataFrame:
    """Count, per country, the persons in equivalence classes smaller than ``min_size``."""
    class_size = col("count")
    at_risk_count = sum_or_zero(when(class_size < min_size, class_size))
    equivalence_classes = persons.groupBy(*QUASI_IDENTIFIERS).count()
    return equivalence_classes.groupBy("country").agg(
        F.sum(class_size).alias("persons"),
        count("*").alias("classes"),
        F.min(class_size).alias("smallest_class"),
        count_if(class_size == 1).alias("unique_persons"),
        at_risk_count.alias("at_risk"),
        (at_risk_count / F.sum(class_size)).alias("at_risk_share"),
    )


def build_k_anonymous_groups(
    persons: DataFrame, min_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Aggregate staged persons into the most specific groups with at least ``min_size`` members.

    Each level releases the groups that meet the threshold and rolls the remaining counts up to
    the next generalization level. Persons remaining after the last level are suppressed.
    """
    remaining = persons.filter(is_staged_age(col("age"))).withColumn("persons", lit(1))
    released_groups = []
    for level, keys in enumerate(GENERALIZATION_LEVELS):
        if "age" in remaining.columns:
            remaining = remaining.withColumn("age_group", age_bucket(col("age")))
        groups = remaining.groupBy(*keys).agg(F.sum("persons").alias("persons"))
        meets_min_size = col("persons") >= min_size
        age_label = col(keys[0]).cast("string")
        released_groups.append(
            groups.filter(meets_min_size).select(
                lit(level).alias("round_no"),
                age_label.alias("age_label"),
                *keys[1:],
                "persons"
            )
        )
        remaining = groups.filter(~meets_min_size)
    return union_by_name(released_groups)
