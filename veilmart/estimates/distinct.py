"""Approximate distinct counts from HyperLogLog sketches, which can be stored and merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    trunc,
    when,
    xxhash64,
)

from veilmart.functions.masks import email_provider
from veilmart.functions.numbers import share, sum_or_zero
from veilmart.functions.periods import utc_day
from veilmart.operators.reshape import explode_rows, union_by_name
from veilmart.operators.skew import task_group

# Sketches of 2**14 registers take 16 KB and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def estimate_field_uniqueness(records: DataFrame) -> DataFrame:
    """Estimate each identifying field's distinct count and its ratio to the non-null count."""
    fields = {
        "id": col("id"),
        "email": col("email"),
        "phone": col("phone"),
        "email_provider": email_provider(col("email")),
        "country": col("address.country"),
    }
    # Hash the values first because HLL sketches ignore empty strings.
    hashes = [when(value.isNotNull(), xxhash64(value)) for value in fields.values()]
    partial_aggs = records.select(hashes).toDF(*fields).groupBy(task_group())
    partial_aggs = partial_aggs.agg(
        *[count(name).alias(f"{name}_count") for name in fields],
        *[
            hll_sketch_agg(name, HLL_LG_CONFIG_K).alias(f"{name}_sketch")
            for name in fields
        ],
    )
    totals = partial_aggs.agg(
        *[sum_or_zero(col(f"{name}_count")).alias(f"{name}_count") for name in fields],
        *[
            _estimate_distinct_count(f"{name}_sketch", f"{name}_count").alias(name)
            for name in fields
        ],
    )
    rows = [
        {
            "field": name,
            "non_null": col(f"{name}_count"),
            "distinct_estimate": col(name),
            "uniqueness_estimate": share(col(name), col(f"{name}_count")),
        }
        for name in fields
    ]
    return totals.select(explode_rows(rows))


def daily_id_sketches(records: DataFrame) -> DataFrame:
    """Return the count and HLL ``sketch`` of non-null ids for each UTC fetch ``day``."""
    by_day = records.filter(isnotnull("id")).groupBy(
        utc_day(col("fetched_at")).alias("day")
    )
    return by_day.agg(
        count("*").alias("row_count"),
        hll_sketch_agg("id", HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_distinct_ids_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to row counts and distinct id estimates by day, month and overall."""
    keys_by_level = {"day": [col("day")], "month": [trunc("day", "month")], "all": []}
    rollups = [
        sketches.groupBy(*[key.alias("period_start") for key in group_keys]).agg(
            lit(level).alias("level"),
            sum_or_zero(col("row_count")).alias("row_count"),
            _estimate_distinct_count("sketch", "row_count").alias("distinct_ids"),
        )
        for level, group_keys in keys_by_level.items()
    ]
    return union_by_name(rollups).select(
        "level", "period_start", "row_count", "distinct_ids"
    )


def _estimate_distinct_count(sketch_col: str, count_col: str) -> Column:
    """Merge the sketches and estimate the distinct count, capped at the number of input values."""
    return least(
        hll_sketch_estimate(hll_union_agg(sketch_col)), sum_or_zero(col(count_col))
    )
