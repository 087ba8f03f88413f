"""Staging and mart queries over a dataset's persons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit

from veilmart.functions.numbers import sum_or_zero
from veilmart.load.persons import persons_table
from veilmart.models import breakdowns, movements
from veilmart.models.incremental import CountryCounts
from veilmart.models.marts import Marts
from veilmart.models.staging import stage, uses_provider
from veilmart.models.views import (
    MODEL_VIEWS,
    define_models_over,
    register_published_views,
    publish_views,
    read_marts,
)
from veilmart.operators.reshape import combine_on_keys, union_by_name
from veilmart.settings import Settings
from veilmart.sources.dataset import read_table, table_location
from veilmart.storage import Workspace, materialize


def stg_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging model: age bucket, email provider and country of persons aged 18 to 80.

    Returns one row per person, without the id. Provider and country pass through unchanged.
    """
    return stage(read_table(spark, data_dir, "persons"))


def persons_email_usage(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return the configured provider's share of staged persons in the configured country.

    Always returns one row; the percentage is null if the country has no staged persons.
    """
    settings = settings or Settings.from_environment()
    return Marts.of_persons(
        read_table(spark, data_dir, "persons"), settings
    ).email_usage()


def persons_age_groups(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return the configured provider's share among seniors.

    Seniors are aged 61 to 80. Returns one row, or no rows if there are no seniors.
    """
    settings = settings or Settings.from_environment()
    return Marts.of_persons(
        read_table(spark, data_dir, "persons"), settings
    ).age_groups()


def persons_location(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return the countries in the top three ranks by the provider's user count, highest first.

    Tied countries share a rank, so there may be more than three rows. A null country is ranked too.
    """
    settings = settings or Settings.from_environment()
    location = Marts.of_persons(
        read_table(spark, data_dir, "persons"), settings
    ).location()
    return location.orderBy(desc("gmail_users"), "country")


def build_models(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Register the staging model and the three marts as views, and return the marts' rows.

    SQL in the same session can then query ``stg_persons``, ``persons_email_usage``,
    ``persons_age_groups`` and ``persons_location``. ``model`` identifies each row's source mart.
    """
    settings = settings or Settings.from_environment()
    define_models_over(read_table(spark, data_dir, "persons"), settings)
    return read_marts(spark)


def publish_catalog(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Publish the views, populate their base table, and describe all five from a new session.

    Returns one row per ``relation``, with its column names, row count and the number of provider
    users it contains or aggregates. The new session receives only the workspace root path.
    """
    settings = settings or Settings.from_environment()
    workspace = workspace or Workspace.fresh(spark, "catalog")
    publish_views(workspace, settings)
    persons_table(workspace).replace(read_table(spark, data_dir, "persons"))

    reader_session = spark.newSession()
    register_published_views(reader_session, workspace.root)

    def describe_relation(name: str) -> DataFrame:
        relation = reader_session.table(name)
        is_mart = "gmail_users" in relation.columns
        user_count = (
            col("gmail_users") if is_mart else uses_provider(settings).cast("long")
        )
        return relation.agg(
            lit(name).alias("relation"),
            lit("view" if name in MODEL_VIEWS else "table").alias("kind"),
            lit(relation.columns).alias("column_names"),
            count("*").alias("row_count"),
            sum_or_zero(user_count).alias("gmail_users"),
        )

    return union_by_name(map(describe_relation, ("persons", *MODEL_VIEWS)))


def email_usage_by_demographics(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return the provider's share by country and age bucket, with subtotals and a grand total.

    ``level`` identifies each row's grouping set, which also distinguishes subtotals from rows with
    a null country.
    """
    settings = settings or Settings.from_environment()
    return breakdowns.usage_cube(stg_persons(spark, data_dir), settings)


def top_providers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email providers in the top three ranks for each country.

    Ties are included. Null and empty providers are not ranked, but their users still count toward
    the percentage denominator.
    """
    return breakdowns.top_providers(stg_persons(spark, data_dir))


def gmail_adoption_trend(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return the configured provider's share of newly seen adults by month and gender.

    An id is new in the UTC month in which its first loadable record was fetched.
    """
    settings = settings or Settings.from_environment()
    return movements.adoption_by_month(
        read_table(spark, data_dir, "raw_persons"), settings
    )


def month_end_usage(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return the configured provider's share in each country as of each month end.

    Replays historical upserts. Months in which a country's counts did not change are omitted.
    """
    settings = settings or Settings.from_environment()
    return movements.usage_at_month_end(
        read_table(spark, data_dir, "raw_persons"), settings
    )


def provider_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the persons each email provider gained from and lost to other providers.

    Returns one row per provider involved in a switch. A person counts once in each direction.
    """
    return movements.switches_by_provider(read_table(spark, data_dir, "raw_persons"))


def incremental_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Apply the raw records as one batch and return the per-country counts before and after.

    The counts are updated from new and changed persons only, and still match a full recount.
    Returns one row per country with staged persons either before or after the refresh.
    """
    settings = settings or Settings.from_environment()
    workspace = workspace or Workspace.fresh(spark, "counts")
    counts = CountryCounts(
        workspace, settings, copy_of=table_location(data_dir, "persons")
    )
    before = materialize(counts.read(), "counts").toDF(
        "country", "total_before", "gmail_before"
    )
    counts.apply(read_table(spark, data_dir, "raw_persons"))
    after = counts.read().toDF("country", "total_after", "gmail_after")
    return combine_on_keys([before, after], ["country"]).fillna(0)
