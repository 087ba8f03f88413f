"""Compute the metrics for both dashboards from the staging value counts and the marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count_if, get, isnotnull, lit

from veilmart.functions.ages import SENIOR_BUCKET
from veilmart.functions.numbers import percentage
from veilmart.models.marts import TOP_RANKS, Marts
from veilmart.models.staging import uses_provider
from veilmart.operators.reshape import explode_rows, combine_on_keys
from veilmart.quality.profile import SCORE_COLUMNS, dashboard_profile
from veilmart.settings import Settings

HEADLINE_METRICS = ("gmail_germany", "gmail_over_60")


def compute_headline_metrics(staged_df: DataFrame, settings: Settings) -> DataFrame:
    """Return one row with the two headline percentages, using one pass instead of one per mart."""
    segments = (col("country") == settings.country, col("age_group") == SENIOR_BUCKET)
    percentages = [
        percentage(
            count_if(segment & uses_provider(settings)), count_if(segment)
        ).alias(name)
        for name, segment in zip(HEADLINE_METRICS, segments)
    ]
    return staged_df.agg(*percentages).fillna(0.0)


def compute_report_metrics(
    counts_df: DataFrame, settings: Settings, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one metrics row per scope, with 0 for empty marts. Scans ``counts_df`` repeatedly."""
    marts = Marts.of_census(counts_df, settings, scope)
    headline_dfs = [
        mart.select(*scope, col("gmail_percentage").alias(name))
        for name, mart in zip(
            HEADLINE_METRICS, (marts.email_usage(), marts.age_groups())
        )
    ]
    metric_dfs = [
        dashboard_profile(counts_df, scope),
        marts.location_head(),
        *headline_dfs,
    ]
    combined_df = combine_on_keys(metric_dfs, scope).fillna(0.0, HEADLINE_METRICS)
    return combined_df.withColumn("top", coalesce("top", array()))


def unpivot_metrics(metrics_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``compute_report_metrics`` output to rows of ``metric``, ``label`` and ``value``."""
    null_label = lit(None).cast("string")
    rows = [
        {"metric": name, "label": null_label, "value": col(name).cast("double")}
        for name in (
            "total_records",
            "valid_records",
            "overall_score",
            *SCORE_COLUMNS,
            *HEADLINE_METRICS,
        )
    ]
    for index in range(TOP_RANKS):
        entry = get("top", index)
        user_count = entry["gmail_users"].cast("double")
        rows.append(
            {
                "metric": f"top_{index + 1}",
                "label": entry["country"],
                "value": user_count,
            }
        )
    return metrics_df.select(*scope, explode_rows(rows)).filter(isnotnull("value"))
