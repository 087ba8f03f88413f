"""Audits of the load rules: which raw records are rejected, dropped or bucketed differently."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from veilmart.functions import ages
from veilmart.functions.numbers import share, sum_or_zero
from veilmart.load.masking import expand_compact_persons, record_age
from veilmart.load.persons import latest_compact_persons
from veilmart.load.screening import deduplicate_records, exceeds_32_bits
from veilmart.operators.joins import salted_join, avoid_broadcast_if_large
from veilmart.operators.reshape import explode_rows
from veilmart.operators.skew import find_hot_keys
from veilmart.sources.schemas import PERSONS


def check_strict_load(records: DataFrame, persons: DataFrame) -> DataFrame:
    """Check whether each load would pass an atomic insert with a 32-bit key and strict dates.

    Loads are validated independently against ``persons``. Duplicate ids within a load are allowed.
    """
    has_bad_birthday = ages.is_bad_birthday(col("birthday")).alias("bad")
    id_counts = (
        deduplicate_records(records, "load_id", "id", has_bad_birthday)
        .groupBy("load_id", "id")
        .agg(F.count("*").alias("records"), count_if("bad").alias("bad"))
    )
    existing_ids = avoid_broadcast_if_large(
        persons.select("id", lit(True).alias("stored"))
    )
    hot_keys = find_hot_keys(records, ["id"])
    joined = salted_join(
        id_counts, existing_ids, ["id"], "left", spread_by="load_id", hot=hot_keys
    )
    violations = {
        "null_ids": sum_or_zero(when(isnull("id"), col("records"))),
        "out_of_range_ids": count_if(exceeds_32_bits(col("id"))),
        "stored_ids": F.count("stored"),
        "bad_birthdays": F.sum("bad"),
    }
    load_stats = joined.groupBy("load_id").agg(
        F.sum("records").alias("records"),
        F.count("id").alias("distinct_ids"),
        *[count.alias(name) for name, count in violations.items()],
    )
    return load_stats.withColumn("accepted", greatest(*violations) == 0)


def preview_merge(records: DataFrame, persons: DataFrame, as_of: date) -> DataFrame:
    """Count, per column, the changes that merging the latest records would make to existing rows.

    A merge replaces whole rows, so a value that is null in the latest record is ``blanked``.
    """
    value_cols = PERSONS.names[1:]
    existing = persons.select("id", struct(*value_cols).alias("old"))
    incoming = expand_compact_persons(latest_compact_persons(records, as_of))

    def count_changes(name: str) -> Column:
        old, new = col("old")[name], col(name)
        return struct(
            lit(name).alias("column_name"),
            count_if(old.eqNullSafe(new)).alias("unchanged"),
            count_if(old != new).alias("changed"),
            count_if(old.isNull() & new.isNotNull()).alias("filled"),
            count_if(old.isNotNull() & new.isNull()).alias("blanked"),
        )

    counts = existing.join(incoming, "id").agg(
        array(*map(count_changes, value_cols)).alias("effects")
    )
    return counts.select(inline("effects"))


def build_staging_funnel(records: DataFrame, as_of: date) -> DataFrame:
    """Count the raw rows dropped by each staging rule, and the rows that reach staging."""
    has_bad_birthday = ages.is_bad_birthday(col("birthday")).alias("bad")
    row_counts = records.groupBy(
        "seq", "id", has_bad_birthday, record_age(as_of).alias("age")
    ).count()
    id_stats = row_counts.groupBy("id", "bad").agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("records"),
        min_by("age", "seq").alias("age"),
    )
    distinct_count = col("records")
    age = col("age")
    is_loadable = isnotnull("id") & ~col("bad")
    outcomes = {
        "repeated_row": col("rows") - distinct_count,
        "null_id": when(isnull("id"), distinct_count),
        "bad_birthday": when(isnotnull("id") & col("bad"), distinct_count),
        "duplicate_id": when(is_loadable, distinct_count - 1),
        "no_age": when(is_loadable & age.isNull(), 1),
        f"under_{ages.MIN_AGE}": when(is_loadable & (age < ages.MIN_AGE), 1),
        f"over_{ages.MAX_AGE}": when(is_loadable & (age > ages.MAX_AGE), 1),
        "staged": when(is_loadable & ages.is_staged_age(age), 1),
    }
    totals = id_stats.agg(
        sum_or_zero(col("rows")).alias("rows"),
        *[sum_or_zero(count).alias(outcome) for outcome, count in outcomes.items()],
    )
    steps = [
        {"step": step, "fate": outcome, "row_count": col(outcome)}
        for step, outcome in enumerate(outcomes, start=1)
    ]
    funnel = totals.select("rows", explode_rows(steps))
    return funnel.withColumn("share", share(col("row_count"), col("rows"))).drop("rows")


def compare_age_buckets(records: DataFrame, as_of: date) -> DataFrame:
    """Count records by stored (calendar-year) age bucket and exact (completed-years) age bucket."""
    birth_date = col("born")
    birthdays = deduplicate_records(
        records, ages.birth_date(col("birthday")).alias("born")
    )
    date_counts = birthdays.filter(birth_date.isNotNull()).groupBy("born").count()
    bucket_counts = date_counts.groupBy(
        _age_bucket_or_out_of_range(ages.calendar_year_age(birth_date, as_of)).alias(
            "load_bucket"
        ),
        _age_bucket_or_out_of_range(ages.exact_age(birth_date, as_of)).alias(
            "true_bucket"
        ),
    ).agg(F.sum("count").alias("records"))
    return bucket_counts.withColumn("moved", col("load_bucket") != col("true_bucket"))


def decade_groups(persons: DataFrame) -> DataFrame:
    """Count persons per age decade, and those whose stored ``age_group`` does not match it."""
    label_counts = persons.groupBy("age", "age_group").count()
    decade = ages.decade_label(col("age"))
    mismatch_count = when(~decade.eqNullSafe(col("age_group")), col("count"))
    return label_counts.groupBy(decade.alias("decade_group")).agg(
        F.sum("count").alias("persons"), sum_or_zero(mismatch_count).alias("relabelled")
    )


def _age_bucket_or_out_of_range(age: Column) -> Column:
    label = when(age < ages.MIN_AGE, f"under_{ages.MIN_AGE}")
    return label.when(age > ages.MAX_AGE, f"over_{ages.MAX_AGE}").otherwise(
        ages.age_bucket(age)
    )
