"""Quantiles and frequent values of a column, computed from bounded-size summaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    isnotnull,
    lit,
    when,
)

from veilmart.operators.skew import task_group

PERCENTILES = (10, 50, 90)
# Counters per value that could be reported. The sketch then overcounts by less than a third of the
# reporting threshold, and it never undercounts.
_COUNTERS_PER_RESULT = 10


def compute_age_quantiles(persons: DataFrame) -> DataFrame:
    """Compute the 10th, 50th and 90th age percentiles per country.

    Age has low cardinality, so a histogram is both exact and smaller than a quantile sketch.
    """
    histogram = persons.filter(isnotnull("age")).groupBy("country", "age").count()
    window = Window.partitionBy("country")
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("count").over(window.orderBy("age")),
            "all": F.sum("count").over(window),
        }
    )
    percentile_reached = {p: col("so_far") * 100 >= col("all") * p for p in PERCENTILES}
    return cumulative_counts.groupBy("country").agg(
        F.sum("count").alias("persons"),
        *[
            F.min(when(condition, col("age"))).alias(f"p{p}")
            for p, condition in percentile_reached.items()
        ],
    )


def find_frequent_providers(persons: DataFrame, one_in_n: int = 200) -> DataFrame:
    """Find providers that account for at least ``1 / one_in_n`` of the non-empty values.

    Uses a frequent-items sketch. There are no false negatives, but providers just below the
    threshold may be included.
    """
    max_items_tracked = lit(one_in_n * _COUNTERS_PER_RESULT)
    sketch = call_function(
        "approx_top_k_accumulate", col("email_provider"), max_items_tracked
    )
    partial_aggs = persons.filter(col("email_provider") != "").groupBy(task_group())
    partial_aggs = partial_aggs.agg(sketch.alias("sketch"), count("*").alias("users"))
    # Group by a constant so that empty input yields no rows instead of a null sketch.
    merged = partial_aggs.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("users").alias("total_users"),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(2 * one_in_n))
    candidates = merged.select(
        inline(top_k).alias("email_provider", "users_estimate"), "total_users"
    )
    return candidates.filter(col("users_estimate") * one_in_n >= col("total_users"))
