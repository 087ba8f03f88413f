"""DuckDB reference SQL that defines the expected results of the models."""

from veilmart.functions.sql import (
    EXAMPLE_SETTINGS,
    IN_COUNTRY,
    IS_GMAIL,
    PROVIDER,
    bucket,
    count_where,
    percentage,
    total,
)
from veilmart.load.sql import RECORDS_CTE, UPSERT_PERSONS
from veilmart.sources.schemas import PERSONS

GMAIL_USERS = count_where(IS_GMAIL)
GMAIL_PERCENTAGE = percentage(GMAIL_USERS, "count(*)")


def build_staged_cte(table: str) -> str:
    """Build the ``staged`` CTE, which selects persons aged 18 to 80 with their age bucket."""
    return f"""staged AS (
        SELECT * REPLACE ({bucket("age")} AS age_group) FROM {table} WHERE age BETWEEN 18 AND 80)"""


STAGED_CTE = build_staged_cte("persons")

STG_PERSONS = f"WITH {STAGED_CTE} SELECT age_group, email_provider, country FROM staged"

PERSONS_EMAIL_USAGE = f"""
WITH {STAGED_CTE}
SELECT '{EXAMPLE_SETTINGS.country}' AS country, {GMAIL_USERS} AS gmail_users,
       count(*) AS total_users, {GMAIL_PERCENTAGE} AS gmail_percentage
FROM staged WHERE {IN_COUNTRY}"""

PERSONS_AGE_GROUPS = f"""
WITH {STAGED_CTE}
SELECT age_group, count(*) AS total_seniors, {GMAIL_USERS} AS gmail_users,
       {GMAIL_PERCENTAGE} AS gmail_percentage
FROM staged WHERE age > 60 GROUP BY age_group"""

PERSONS_LOCATION = f"""
WITH {STAGED_CTE},
counts AS (SELECT country, {GMAIL_USERS} AS gmail_users FROM staged GROUP BY country),
ranked AS (
    SELECT *, 1 + (SELECT count(DISTINCT gmail_users) FROM counts
                   WHERE gmail_users > this.gmail_users) AS rank
    FROM counts AS this)
SELECT * FROM ranked WHERE gmail_users > 0 AND rank <= 3 ORDER BY rank"""

BUILD_MODELS = f"""
SELECT 'persons_email_usage' AS model, country AS label, gmail_users, total_users,
       gmail_percentage, CAST(NULL AS BIGINT) AS rank
FROM ({PERSONS_EMAIL_USAGE})
UNION ALL
SELECT 'persons_age_groups', age_group, gmail_users, total_seniors, gmail_percentage, NULL
FROM ({PERSONS_AGE_GROUPS})
UNION ALL
SELECT 'persons_location', country, gmail_users, NULL, NULL, rank FROM ({PERSONS_LOCATION})"""

EMAIL_USAGE_BY_DEMOGRAPHICS = f"""
WITH {STAGED_CTE}
SELECT ['country_age', 'country', 'age', 'all'][grouping(country, age_group) + 1] AS level,
       country, age_group, count(*) AS total_users, {GMAIL_USERS} AS gmail_users,
       {GMAIL_PERCENTAGE} AS gmail_percentage
FROM staged GROUP BY CUBE (country, age_group)"""

TOP_PROVIDERS_PER_COUNTRY = f"""
WITH {STAGED_CTE},
counts AS (
    SELECT country, email_provider, count(*) AS users,
           sum(count(*)) OVER (PARTITION BY country) AS everybody
    FROM staged GROUP BY country, email_provider)
SELECT country, email_provider, users,
       dense_rank() OVER (PARTITION BY country ORDER BY users DESC) AS rank,
       {percentage("users", "everybody")} AS percentage
FROM counts WHERE email_provider <> '' QUALIFY rank <= 3"""

GMAIL_ADOPTION_TREND = f"""
WITH {RECORDS_CTE}, {build_staged_cte("firsts")},
months AS (
    SELECT gender, CAST(date_trunc('month', timezone('UTC', staged.fetched_at)) AS DATE) AS month,
           count(*) AS new_persons, {GMAIL_USERS} AS gmail_users,
           {GMAIL_PERCENTAGE} AS gmail_percentage
    FROM staged JOIN records USING (seq) GROUP BY 1, 2)
SELECT *, {percentage("sum(gmail_users) OVER so_far", "sum(new_persons) OVER so_far")}
          AS cumulative_percentage
FROM months WINDOW so_far AS (PARTITION BY gender ORDER BY month)"""

MONTH_END_USAGE = f"""
WITH {RECORDS_CTE},
dated AS (
    SELECT *, CAST(date_trunc('month', timezone('UTC', fetched_at)) AS DATE) AS seen FROM loadable),
months AS (SELECT DISTINCT seen AS month FROM dated),
snapshots AS (
    SELECT DISTINCT ON (month, id) * FROM months JOIN dated ON seen <= month
    ORDER BY month, id, fetched_at DESC, seq DESC),
{build_staged_cte("snapshots")},
known AS (SELECT DISTINCT month, country FROM months JOIN dated ON seen <= month),
usage AS (
    SELECT known.country, known.month, count(id) AS total_users, {GMAIL_USERS} AS gmail_users
    FROM known LEFT JOIN staged
        ON known.month = staged.month AND known.country IS NOT DISTINCT FROM staged.country
    GROUP BY 1, 2)
SELECT *, {percentage("gmail_users", "total_users")} AS gmail_percentage
FROM usage WINDOW so_far AS (PARTITION BY country ORDER BY month)
QUALIFY total_users <> lag(total_users, 1, 0) OVER so_far
     OR gmail_users <> lag(gmail_users, 1, 0) OVER so_far"""

PROVIDER_SWITCHES = f"""
WITH {RECORDS_CTE},
steps AS (
    SELECT {PROVIDER} AS new,
           [id::VARCHAR, birthday, lower(trim(firstname, ' ')), lower(trim(lastname, ' '))]
               AS person,
           lag(new) OVER (PARTITION BY person ORDER BY fetched_at, seq) AS old
    FROM records WHERE id IS NOT NULL AND birthday IS NOT NULL AND new <> ''),
sides AS (
    SELECT DISTINCT person, unnest([new, old]) AS email_provider, unnest([true, false]) AS won
    FROM steps WHERE new <> old)
SELECT email_provider, {count_where("won")} AS gained, {count_where("NOT won")} AS lost,
       gained - lost AS net
FROM sides GROUP BY email_provider"""

INCREMENTAL_MART_REFRESH = f"""
WITH states AS (
    SELECT false AS later, age, country, email_provider FROM persons
    UNION ALL
    SELECT true, age, country, email_provider FROM ({UPSERT_PERSONS}))
SELECT country, {count_where("NOT later")} AS total_before,
       {count_where(f"NOT later AND {IS_GMAIL}")} AS gmail_before,
       {count_where("later")} AS total_after, {count_where(f"later AND {IS_GMAIL}")} AS gmail_after
FROM states WHERE age BETWEEN 18 AND 80 GROUP BY country"""


def _describe_relation_sql(name: str, query: str, columns: str) -> str:
    user_count = total("gmail_users") if "gmail_users" in columns else GMAIL_USERS
    return f"""SELECT '{name}' AS relation, '{"table" if name == "persons" else "view"}' AS kind,
        {columns.split()} AS column_names, count(*) AS row_count, {user_count} AS gmail_users
        FROM ({query})"""


PUBLISH_CATALOG = " UNION ALL ".join(
    [
        _describe_relation_sql("persons", "FROM persons", " ".join(PERSONS.names)),
        _describe_relation_sql(
            "stg_persons", STG_PERSONS, "age_group email_provider country"
        ),
        _describe_relation_sql(
            "persons_email_usage",
            PERSONS_EMAIL_USAGE,
            "country gmail_users total_users gmail_percentage",
        ),
        _describe_relation_sql(
            "persons_age_groups",
            PERSONS_AGE_GROUPS,
            "age_group total_seniors gmail_users gmail_percentage",
        ),
        _describe_relation_sql(
            "persons_location", PERSONS_LOCATION, "country gmail_users rank"
        ),
    ]
)
