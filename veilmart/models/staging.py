"""The staging model and its aggregates, which feed the marts, data tests and reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from veilmart.functions.ages import age_bucket, is_staged_age
from veilmart.functions.numbers import percentage
from veilmart.operators.reshape import explode_rows, value_counts
from veilmart.settings import Settings

STAGED_FIELDS = ("age_group", "email_provider", "country")
# The person columns that the usage aggregates depend on, and the resulting count columns.
COUNTED_FIELDS = ("age", "email_provider", "country")
USAGE_COUNTS = ("total_users", "gmail_users")


def stage(persons: DataFrame, *keep: str) -> DataFrame:
    """Select the ``keep`` columns, age bucket, provider and country of persons aged 18 to 80.

    The bucket is derived from the age, never from the stored label.
    """
    age = col("age")
    return persons.filter(is_staged_age(age)).select(
        *keep, age_bucket(age).alias("age_group"), "email_provider", "country"
    )


def uses_provider(settings: Settings) -> Column:
    """Return whether a person uses the configured email provider."""
    return col("email_provider") == settings.provider


def usage_by(staged: DataFrame, settings: Settings, *keys: str | Column) -> DataFrame:
    """Count ``total_users`` and the provider's ``gmail_users``, grouped by ``keys``."""
    return staged.groupBy(*keys).agg(
        count("*").alias("total_users"),
        count_if(uses_provider(settings)).alias("gmail_users"),
    )


def compute_usage_deltas(
    changes: DataFrame, settings: Settings, *keys: str
) -> DataFrame:
    """Compute the net change in usage counts, grouped by country and ``keys``.

    Each change row holds the new ``COUNTED_FIELDS`` values and a ``replaced`` struct with the
    previous values. The struct is null for an insert.
    """
    sign = col("sign")
    addition = {"sign": 1} | {name: col(name) for name in COUNTED_FIELDS}
    retraction = {"sign": -1} | {name: col("replaced")[name] for name in COUNTED_FIELDS}
    deltas = stage(
        changes.select(*keys, explode_rows([addition, retraction])), *keys, "sign"
    )
    return deltas.groupBy("country", *keys).agg(
        F.sum(sign).alias("total_users"),
        F.sum(when(uses_provider(settings), sign).otherwise(0)).alias("gmail_users"),
    )


def with_percentage(usage: DataFrame) -> DataFrame:
    """Add ``gmail_percentage`` to usage counts; it is null when ``total_users`` is zero."""
    share = percentage(col("gmail_users"), col("total_users"))
    return usage.withColumn("gmail_percentage", share)


def count_staged_values(
    staged: DataFrame, settings: Settings, scope: Sequence[str] = ()
) -> DataFrame:
    """Count ``records`` and ``gmail_users`` for each ``value`` of each staged ``field``.

    The marts, data tests and quality profile can all be derived from these counts, so a job that
    needs several of them scans the persons table only once.
    """
    user_count = count_if(uses_provider(settings)).alias("gmail_users")
    return value_counts(staged, STAGED_FIELDS, scope, user_count)
