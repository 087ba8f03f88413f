"""Report queries over the persons table in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from veilmart.functions.numbers import percentage_text
from veilmart.models.marts import Marts
from veilmart.models.queries import stg_persons
from veilmart.reports.dashboards import show_dashboards
from veilmart.reports.figures import (
    HEADLINE_METRICS,
    unpivot_metrics,
    compute_headline_metrics,
)
from veilmart.settings import Settings
from veilmart.sources.dataset import read_table, table_location


def top_countries(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return the top three countries by users of the configured provider, numbered for display.

    Unlike in the location mart, ties never add rows: they are broken by name, with nulls last.
    """
    settings = settings or Settings.from_environment()
    top_df = Marts.of_persons(
        read_table(spark, data_dir, "persons"), settings
    ).location_head()
    exploded_df = top_df.select(posexplode("top").alias("place", "entry"))
    return exploded_df.select((col("place") + 1).alias("position"), "entry.*")


def gmail_headline_figures(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return the analytics dashboard's two headline percentages as numbers and formatted strings.

    These are the provider's share of users in the configured country and among seniors. An empty
    segment yields 0.
    """
    settings = settings or Settings.from_environment()
    metrics_df = compute_headline_metrics(stg_persons(spark, data_dir), settings)
    unpivoted_df = metrics_df.unpivot(
        [], list(HEADLINE_METRICS), "metric", "percentage"
    )
    return unpivoted_df.withColumn("shown", percentage_text(col("percentage")))


def generate_report(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Print the quality and analytics dashboards and return all their metrics.

    Returns one row per ``metric``; top-country rows have the country as their ``label``. Raises
    ``MissingTableError`` if the persons table does not exist.
    """
    settings = settings or Settings.from_environment()
    return unpivot_metrics(
        show_dashboards(spark, table_location(data_dir, "persons"), settings)
    )
