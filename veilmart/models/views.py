"""Register the models as temporary views, or publish their definitions for later sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from veilmart.functions.ages import (
    AGE_BUCKETS,
    BUCKET_LABELS,
    MAX_AGE,
    MIN_AGE,
    SENIOR_BUCKET,
)
from veilmart.load.persons import persons_table
from veilmart.models.marts import TOP_RANKS, Marts
from veilmart.models.staging import stage
from veilmart.operators.reshape import explode_rows, union_by_name
from veilmart.settings import Settings
from veilmart.sources.schemas import INT, TEXT, struct
from veilmart.storage import Table, Workspace

MART_VIEWS = ("persons_email_usage", "persons_age_groups", "persons_location")
MODEL_VIEWS = ("stg_persons", *MART_VIEWS)


def define_models(
    spark: SparkSession,
    settings: Settings,
    source: str = "persons",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Create or replace ``stg_persons`` and the mart views over the ``source`` table.

    The views are evaluated lazily. Returns the staging view.
    """
    stage(spark.table(source), *scope).createOrReplaceTempView("stg_persons")
    marts = Marts.of_persons(spark.table(source), settings, scope)
    location = marts.location().orderBy(*scope, desc("gmail_users"), "country")
    for name, mart in zip(
        MART_VIEWS, (marts.email_usage(), marts.age_groups(), location)
    ):
        mart.createOrReplaceTempView(name)
    return spark.table("stg_persons")


def define_models_over(
    persons: DataFrame, settings: Settings, scope: Sequence[str] = ()
) -> DataFrame:
    """Register the ``persons`` view, define the models over it, and return the staging view."""
    persons.createOrReplaceTempView("persons")
    return define_models(persons.sparkSession, settings, scope=scope)


def drop_models(spark: SparkSession) -> None:
    """Drop the session's ``persons`` and model views, if they exist."""
    for name in (*reversed(MODEL_VIEWS), "persons"):
        spark.catalog.dropTempView(name)


def read_marts(spark: SparkSession) -> DataFrame:
    """Union the three mart views; ``label`` holds each row's country or age bucket."""
    renames = {"country": "label", "age_group": "label", "total_seniors": "total_users"}
    marts = union_by_name(
        spark.table(view).withColumnsRenamed(renames).withColumn("model", lit(view))
        for view in MART_VIEWS
    )
    return marts.select(
        "model", "label", "gmail_users", "total_users", "gmail_percentage", "rank"
    )


def view_definitions_table(workspace: Workspace) -> Table:
    """Return the table of published Spark SQL view definitions, numbered in dependency order."""
    return workspace.table("views", struct(position=INT, name=TEXT, definition=TEXT))


def publish_views(workspace: Workspace, settings: Settings | None = None) -> None:
    """Write the view definitions for the workspace's persons table, overwriting existing ones.

    The persons table is created if missing, and otherwise left unchanged.
    """
    persons_table(workspace).create()
    definitions = _build_view_definitions(settings or Settings.from_environment())
    rows = [
        {"position": position, "name": name, "definition": definition}
        for position, (name, definition) in enumerate(zip(MODEL_VIEWS, definitions))
    ]
    view_definitions_table(workspace).replace(
        workspace.spark.range(1).select(explode_rows(rows))
    )


def register_published_views(spark: SparkSession, root: str) -> None:
    """Register ``persons`` and the views published in the workspace at ``root`` in a session.

    The views are resolved on every query, so they always reflect the table's current contents.
    """
    workspace = Workspace(spark, root)
    published = view_definitions_table(workspace).read().orderBy("position").collect()
    location = persons_table(workspace).path.replace("`", "``")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW persons AS SELECT * FROM parquet.`{location}`"
    )
    for _, name, definition in published:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {definition}")


def _build_view_definitions(settings: Settings) -> list[str]:
    provider = _sql_string_literal(settings.provider)
    country = _sql_string_literal(settings.country)
    bucket_cases = " ".join(
        f"WHEN age <= {high} THEN '{label}'"
        for (_, high), label in zip(AGE_BUCKETS, BUCKET_LABELS)
    )
    user_count = f"count_if(email_provider = {provider})"
    percentage = f"CAST(round(try_divide(100BD * {user_count}, count(*)), 2) AS DOUBLE)"
    return [
        f"""SELECT CASE {bucket_cases} END AS age_group, email_provider, country
            FROM persons WHERE age BETWEEN {MIN_AGE} AND {MAX_AGE}""",
        f"""SELECT {country} AS country, {user_count} AS gmail_users, count(*) AS total_users,
                {percentage} AS gmail_percentage
            FROM stg_persons WHERE country = {country}""",
        f"""SELECT age_group, count(*) AS total_seniors, {user_count} AS gmail_users,
                {percentage} AS gmail_percentage
            FROM stg_persons WHERE age_group = '{SENIOR_BUCKET}' GROUP BY age_group""",
        f"""SELECT * FROM (
                SELECT country, count(*) AS gmail_users,
                    CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS BIGINT) AS rank
                FROM stg_persons WHERE email_provider = {provider} GROUP BY country
            ) WHERE rank <= {TOP_RANKS} ORDER BY gmail_users DESC, country""",
    ]


def _sql_string_literal(text: str) -> str:
    """Quote ``text`` as a literal, escaped to prevent SQL injection and variable substitution."""
    escaped = (f"\\u{ord(char):04x}" if char in "\\'$" else char for char in text)
    return f"'{''.join(escaped)}'"
