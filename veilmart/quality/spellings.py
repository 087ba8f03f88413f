"""Detect spelling variants of the same value, which the marts count separately."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collate,
    count,
    isnotnull,
    lit,
    min_by,
    struct,
)

from veilmart.operators.reshape import value_counts

# Under this collation, strings that differ only in case or Unicode normalization form are equal.
LENIENT_COLLATION = "UNICODE_CI"
WHITE_SPACE = " \t\r\n"


def find_spelling_variants(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each variant ``value``, its most frequent (``preferred``) spelling and both counts.

    Variants differ in case, Unicode normalization form or surrounding whitespace. Frequency ties
    are broken by ascending code point order.
    """
    match_key = collate(btrim("value", lit(WHITE_SPACE)), LENIENT_COLLATION)
    counts_df = (
        value_counts(df, fields)
        .filter(isnotnull("value"))
        .withColumn("word", match_key)
    )
    preferred_df = counts_df.groupBy("field", "word").agg(
        min_by("value", struct(-col("records"), "value")).alias("preferred"),
        F.max("records").alias("preferred_records"),
        count("*").alias("spellings"),
    )
    return (
        counts_df.join(preferred_df.filter(col("spellings") > 1), ["field", "word"])
        .filter(col("value") != col("preferred"))
        .select("field", "value", "records", "preferred", "preferred_records")
    )
