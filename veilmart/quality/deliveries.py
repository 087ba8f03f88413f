"""Data quality metrics for raw records before masking: per load, per field and month over month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    trim,
    unix_micros,
    when,
)

from veilmart.functions.ages import birth_date
from veilmart.functions.formats import is_country, is_provider
from veilmart.functions.masks import email_provider
from veilmart.functions.numbers import floor_div, share
from veilmart.functions.periods import SECONDS_PER_DAY, utc_month
from veilmart.load.screening import deduplicate_records
from veilmart.operators.reshape import (
    explode_rows,
    unpivot_fields,
    union_by_name,
    value_counts,
)
from veilmart.operators.running import with_prefix_max
from veilmart.sources.schemas import ADDRESS, DETAILS, TEXT

TEXT_FIELDS = (
    *(field.name for field in DETAILS if field.dataType == TEXT),
    *(f"address.{name}" for name in ADDRESS.names),
)


def record_checks() -> dict[str, Column]:
    """Return the row-level quality checks for raw records, keyed by score name."""
    provider = email_provider(col("email"))
    country = col("address.country")
    return {
        "provider_completeness": provider.isNotNull(),
        "country_completeness": country.isNotNull(),
        "birthday_completeness": isnotnull("birthday"),
        "provider_validity": is_provider(provider),
        "country_validity": is_country(country),
        "birthday_validity": birth_date(col("birthday")).isNotNull(),
    }


def score_loads(raw_df: DataFrame) -> DataFrame:
    """Score completeness, validity and uniqueness per load, to trace bad data to its source."""
    checks = record_checks()
    pass_flags = [check.cast("int").alias(name) for name, check in checks.items()]
    pass_counts = [F.sum(name).alias(name) for name in checks]
    by_id = deduplicate_records(raw_df, "load_id", "id", *pass_flags).groupBy(
        "load_id", "id"
    )
    by_id = by_id.agg(F.count("*").alias("records"), *pass_counts)
    non_null_id_count = F.sum(when(isnotnull("id"), col("records")))
    return by_id.groupBy("load_id").agg(
        F.sum("records").alias("records"),
        *[share(F.sum(name), F.sum("records")).alias(name) for name in checks],
        share(F.count("id"), non_null_id_count).alias("id_uniqueness"),
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Return null, blank, distinct and top counts and max length per text field, but no values."""
    # Keep shuffled rows narrow: flatten the address and identify fields by index until the end.
    has_address = isnotnull("address").alias("has_address")
    details_df = deduplicate_records(raw_df, has_address, *TEXT_FIELDS).drop(
        "seq", "has_address"
    )
    columns_by_index = dict(enumerate(map(col, details_df.columns)))
    unpivoted_df = details_df.select(unpivot_fields(columns_by_index))
    # Add a zero count per field so that every field gets a row even when the input is empty.
    zero_counts = explode_rows(
        [{"field": index, "count": 0} for index in columns_by_index]
    )
    zero_counts = raw_df.sparkSession.range(1, numPartitions=1).select(zero_counts)
    value = col("value")

    def count_where(condition: Column) -> Column:
        return when(condition, col("count")).otherwise(0)

    return (
        union_by_name([unpivoted_df.groupBy("field", "value").count(), zero_counts])
        .groupBy("field")
        .agg(
            F.sum("count").alias("records"),
            F.sum(count_where(value.isNull())).alias("nulls"),
            F.sum(count_where(trim(value) == "")).alias("blanks"),
            F.count(value).alias("distinct_values"),
            F.max(count_where(value.isNotNull())).alias("top_count"),
            F.max(length(value)).alias("max_length"),
        )
        .withColumn("field", lit(list(TEXT_FIELDS))[col("field")])
    )


def monthly_drift(raw_df: DataFrame) -> DataFrame:
    """Compute the total variation distance between consecutive months' value distributions."""
    deduped_df = deduplicate_records(
        raw_df,
        utc_month(col("fetched_at")).alias("seen"),
        email_provider(col("email")).alias("email_provider"),
        "address.country",
        "gender",
    )
    counts = value_counts(deduped_df, ["email_provider", "country", "gender"], ["seen"])
    month = col("seen")
    count = col("records")
    zero = lit(0).cast("long")
    rows = [
        {"month": month, "now": count, "before": zero},
        {"month": add_months(month, 1), "now": zero, "before": count},
    ]
    paired = counts.select("field", "value", explode_rows(rows)).groupBy(
        "field", "month", "value"
    )
    paired = paired.agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    # Collapse values with the same pair of counts into one row to shrink the long tail.
    histogram = paired.groupBy("field", "month", "now", "before").agg(
        F.count("*").alias("values")
    )

    current_count = col("now")
    previous_count = col("before")
    num_values = col("values")
    month_window = Window.partitionBy("field", "month")
    totals = {
        "records": F.sum(current_count * num_values).over(month_window),
        "previous_records": F.sum(previous_count * num_values).over(month_window),
    }
    abs_diff = F.abs(
        current_count / col("records") - previous_count / col("previous_records")
    )
    return (
        histogram.withColumns(totals)
        .filter(least(*totals) > 0)
        .groupBy("field", "month", *totals)
        .agg(
            least(F.sum(abs_diff * num_values) / 2, lit(1.0)).alias("distance"),
            F.sum(when(previous_count == 0, num_values).otherwise(0)).alias(
                "new_values"
            ),
        )
    )


def delay_histogram(raw_df: DataFrame) -> DataFrame:
    """Count records and distinct loads by ``days_late``, in whole days.

    Lateness is how far a record's fetch time lags the latest fetch time among records that landed
    before it. Metrics finalized after n days miss records that are n or more days late.
    """
    df = deduplicate_records(
        raw_df, "load_id", unix_micros("fetched_at").alias("fetched")
    )
    df = with_prefix_max(df, "seq", "fetched", "newest")
    delay_micros = greatest("newest", "fetched") - col("fetched")
    days_late = floor_div(delay_micros, SECONDS_PER_DAY * 10**6).alias("days_late")
    return df.groupBy(days_late).agg(
        F.count("*").alias("records"), count_distinct("load_id").alias("loads")
    )
