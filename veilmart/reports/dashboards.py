"""Render the dashboards as a plain-text column, so reports for many runs can be built at once."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    transform,
    when,
)

from veilmart.functions.formats import FORMAT_RULES
from veilmart.functions.numbers import percentage_text, score_text
from veilmart.models.staging import stage, count_staged_values
from veilmart.quality.profile import MEASURES
from veilmart.reports.figures import compute_report_metrics
from veilmart.settings import Settings
from veilmart.sources.dataset import read_location
from veilmart.sources.schemas import PERSONS
from veilmart.storage import materialize

_WIDTH = 68
_METRIC_LINE = "  %-50s%16s"
_FIELD_LINE = "  %-18s%15s%15s%18s"
_COUNTRY_LINE = "  %-6s%-44s%16s"


def show_dashboards(
    spark: SparkSession,
    location: str,
    settings: Settings | None = None,
    print_fn: Callable[[str], None] = print,
) -> DataFrame:
    """Print both dashboards for the persons table at ``location`` and return their metrics."""
    settings = settings or Settings.from_environment()
    staged_df = stage(read_location(spark, location, PERSONS))
    value_counts_df = materialize(count_staged_values(staged_df, settings), "census")
    report_df = with_dashboard_text(
        compute_report_metrics(value_counts_df, settings), settings
    )
    arrow_table = report_df.toArrow()
    print_fn(arrow_table["dashboards"][0].as_py())
    return spark.createDataFrame(arrow_table, report_df.schema).drop("dashboards")


def with_dashboard_text(metrics_df: DataFrame, settings: Settings) -> DataFrame:
    """Add a ``dashboards`` column with both dashboards rendered from each row's metrics."""
    lines = [*_build_quality_lines(), "", *_build_analytics_lines(settings)]
    return metrics_df.withColumn("dashboards", _join_lines(lines))


def _build_quality_lines() -> list[Column | str]:
    field_lines = [
        _format_line(
            _FIELD_LINE,
            field,
            *[score_text(col(f"{field}_{name}")) for name in MEASURES],
        )
        for field in FORMAT_RULES
    ]
    return [
        *_format_heading("Data Quality Dashboard"),
        "Summary",
        _format_line(_METRIC_LINE, "Total records", col("total_records")),
        _format_line(_METRIC_LINE, "Valid records", col("valid_records")),
        _format_line(
            _METRIC_LINE, "Overall quality score", score_text(col("overall_score"))
        ),
        "",
        "Fields",
        _format_line(
            _FIELD_LINE, "Field", "Completeness", "Uniqueness", "Format validity"
        ),
        *field_lines,
    ]


def _build_analytics_lines(settings: Settings) -> list[Column | str]:
    def format_country_line(entry: Column, index: Column) -> Column:
        country = coalesce(entry["country"], lit("(unknown)"))
        return _format_line(_COUNTRY_LINE, index + 1, country, entry["gmail_users"])

    country_lines = [
        "",
        f"Top countries by {settings.provider} users",
        _format_line(_COUNTRY_LINE, "Rank", "Country", "Users"),
        transform("top", format_country_line),
    ]
    return [
        *_format_heading("Analytics Dashboard"),
        f"Share of {settings.provider} users",
        _format_line(
            _METRIC_LINE,
            f"In {settings.country}",
            percentage_text(col("gmail_germany")),
        ),
        _format_line(_METRIC_LINE, "Over 60", percentage_text(col("gmail_over_60"))),
        when(array_size("top") > 0, _join_lines(country_lines)),
    ]


def _format_heading(title: str) -> list[str]:
    return [title.center(_WIDTH).rstrip(), "=" * _WIDTH]


def _format_line(template: str, *cells: Column | str) -> Column:
    return format_string(template, *map(lit, cells))


def _join_lines(lines: list[Column | str]) -> Column:
    return concat_ws("\n", *map(lit, lines))
