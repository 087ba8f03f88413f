"""Email provider usage trends over time, derived from the raw records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lower,
    struct,
    trim,
)

from veilmart.functions.ages import is_staged_age
from veilmart.functions.masks import email_provider
from veilmart.functions.numbers import percentage
from veilmart.functions.periods import utc_month
from veilmart.load.masking import to_compact_persons
from veilmart.load.persons import RECENCY_COLUMNS
from veilmart.load.screening import is_loadable
from veilmart.models.staging import (
    COUNTED_FIELDS,
    USAGE_COUNTS,
    compute_usage_deltas,
    uses_provider,
    with_percentage,
)
from veilmart.operators.dedupe import first_per_key, last_per_key
from veilmart.operators.reshape import any_of
from veilmart.operators.versions import build_scd2_versions
from veilmart.settings import Settings


def adoption_by_month(records: DataFrame, settings: Settings) -> DataFrame:
    """Compute the provider's share of the adults first seen in each month, by gender.

    ``cumulative_percentage`` covers that month and all earlier months.
    """
    month = utc_month(col("fetched_at")).alias("month")
    persons = to_compact_persons(
        records.filter(is_loadable()), settings.as_of, "seq", "gender", month
    )
    is_user = uses_provider(settings).alias("uses")
    monthly_counts = (
        first_per_key(
            persons.select("id", "seq", "gender", "month", "age", is_user),
            ["id"],
            ["seq"],
        )
        .filter(is_staged_age(col("age")))
        .groupBy("gender", "month")
        .agg(count("*").alias("new_persons"), count_if("uses").alias("gmail_users"))
    )
    user_count = col("gmail_users")
    person_count = col("new_persons")
    window = Window.partitionBy("gender").orderBy("month")
    cumulative = percentage(
        F.sum(user_count).over(window), F.sum(person_count).over(window)
    )
    return monthly_counts.withColumns(
        {
            "gmail_percentage": percentage(user_count, person_count),
            "cumulative_percentage": cumulative,
        }
    )


def usage_at_month_end(records: DataFrame, settings: Settings) -> DataFrame:
    """Compute each country's month-end usage for every UTC month in which it changed.

    Each id is counted using its latest loadable record as of that month. Only the last record per
    id and month is needed, so even a heavily skewed id has at most one row per month in its window.
    """
    month = utc_month(col("fetched_at")).alias("month")
    persons = to_compact_persons(
        records.filter(is_loadable()), settings.as_of, *RECENCY_COLUMNS, month
    )
    snapshots = last_per_key(
        persons.drop("masked_zipcode"), ["id", "month"], RECENCY_COLUMNS
    )
    previous = lag(struct(*COUNTED_FIELDS)).over(
        Window.partitionBy("id").orderBy("month")
    )
    deltas = compute_usage_deltas(
        snapshots.withColumn("replaced", previous), settings, "month"
    )
    window = Window.partitionBy("country").orderBy("month")
    return with_percentage(
        deltas.filter(any_of(col(name) != 0 for name in USAGE_COUNTS)).withColumns(
            {name: F.sum(name).over(window) for name in USAGE_COUNTS}
        )
    )


def switches_by_provider(records: DataFrame) -> DataFrame:
    """Count the persons each provider ``gained`` from and ``lost`` to other providers.

    The source reuses ids, so persons are identified by a composite key of id, birthday and name.
    Repeated switches count once in each direction. Records without a provider are ignored.
    """
    normalized_names = [
        lower(trim(name)).alias(name) for name in ("firstname", "lastname")
    ]
    events = records.dropna(subset=["id", "birthday"]).select(
        struct("id", "birthday", *normalized_names).alias("person"),
        *RECENCY_COLUMNS,
        email_provider(col("email")).alias("email_provider"),
    )
    valid_events = events.filter(col("email_provider") != "")
    versions = build_scd2_versions(
        valid_events, "person", *RECENCY_COLUMNS, ["email_provider"]
    )
    switched_in = col("version") > 1
    switched_out = isnotnull("valid_to")
    return (
        versions.filter(switched_in | switched_out)
        .groupBy("email_provider", "person")
        .agg(bool_or(switched_in).alias("came"), bool_or(switched_out).alias("went"))
        .groupBy("email_provider")
        .agg(count_if("came").alias("gained"), count_if("went").alias("lost"))
        .withColumn("net", col("gained") - col("lost"))
    )
