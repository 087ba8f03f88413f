"""Email provider usage breakdowns beyond the marts' fixed provider, country and age bucket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, lit, when

from veilmart.functions.numbers import percentage, sum_or_zero
from veilmart.models.marts import TOP_RANKS
from veilmart.models.staging import USAGE_COUNTS, usage_by, with_percentage
from veilmart.operators.joins import join_null_safe
from veilmart.operators.ranking import filter_top_ranks
from veilmart.operators.reshape import union_by_name
from veilmart.settings import Settings


def usage_cube(staged: DataFrame, settings: Settings) -> DataFrame:
    """Build a usage cube over country and age bucket, with ``level`` naming the grouping set."""
    usage = usage_by(staged, settings, "country", "age_group")
    sum_exprs = [sum_or_zero(col(name)).alias(name) for name in USAGE_COUNTS]
    level = when(grouping("country") == 1, "age").when(
        grouping("age_group") == 1, "country"
    )
    grouping_sets = [("country", "age_group"), ("country",), ("age_group",)]
    grouped = usage.groupingSets(grouping_sets, "country", "age_group")
    grouped = grouped.agg(level.otherwise("country_age").alias("level"), *sum_exprs)
    # Compute the grand total separately because cube() would omit it for empty input.
    grand_total = usage.agg(lit("all").alias("level"), *sum_exprs)
    return with_percentage(
        union_by_name([grouped, grand_total]).select("level", *usage.columns)
    )


def top_providers(staged: DataFrame, max_rank: int = TOP_RANKS) -> DataFrame:
    """Return each country's top-ranked providers and their share of all its staged persons."""
    counts = staged.groupBy("country", "email_provider").agg(count("*").alias("users"))
    totals = counts.groupBy("country").agg(F.sum("users").alias("total"))
    # Null out the count instead of filtering by provider so both branches can share one scan.
    candidates = counts.withColumn(
        "users", when(col("email_provider") != "", col("users"))
    )
    top_ranked = filter_top_ranks(candidates, "users", max_rank, ["country"])
    return join_null_safe(top_ranked, totals, ["country"]).select(
        *top_ranked.columns, percentage(col("users"), col("total")).alias("percentage")
    )
