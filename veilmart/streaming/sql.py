"""DuckDB reference queries for each stream's expected output once all input is processed."""

from veilmart.functions.sql import IS_VALID_COUNTRY, IS_VALID_PROVIDER, count_where
from veilmart.load.sql import RECORDS_CTE
from veilmart.models.sql import GMAIL_PERCENTAGE, GMAIL_USERS, STAGED_CTE
from veilmart.sources.sql import RESPONSES, RUNS

STREAM_LAND_PAGES = f"WITH {RESPONSES} SELECT * FROM unwrapped"

STREAM_RUN_PROGRESS = f"""
WITH {RUNS}, {RESPONSES},
tried AS (
    SELECT run_id, bool_or(usable) AS got, max(attempt) AS attempts, max(requested_at) AS latest
    FROM answers GROUP BY run_id, page_no)
SELECT run_id, pages AS pages_planned, {count_where("got")} AS pages_fetched,
       {count_where("NOT got AND attempts >= 3")} AS pages_failed, max(latest) AS last_request_at,
       CASE WHEN pages_fetched >= pages THEN 'complete'
            WHEN pages_fetched + pages_failed >= pages THEN 'ended_with_gaps'
            ELSE 'running' END AS state
FROM tried JOIN valid_runs USING (run_id) GROUP BY run_id, pages"""

STREAM_MASK_RECORDS = (
    f"WITH {RECORDS_CTE} SELECT * EXCLUDE (load_id, fetched_at) FROM masked"
)

STREAM_UPSERT_PERSONS = f"""
WITH {RECORDS_CTE}
SELECT id, age, email_provider, country, masked_zipcode, seq AS last_seq FROM latest
UNION ALL
SELECT id, age, email_provider, country, masked_zipcode, NULL
FROM persons ANTI JOIN latest USING (id)"""

STREAM_TOP_COUNTRIES = f"""
WITH {STAGED_CTE}
SELECT country, {GMAIL_USERS} AS gmail_users, count(*) AS total_users,
       {GMAIL_PERCENTAGE} AS gmail_percentage,
       dense_rank() OVER (ORDER BY {GMAIL_USERS} DESC) AS rank
FROM staged GROUP BY country HAVING gmail_users > 0 QUALIFY rank <= 3"""

STREAM_QUALITY_WINDOWS = f"""
WITH {RECORDS_CTE}
SELECT timezone('UTC', date_trunc('day', timezone('UTC', fetched_at))) AS window_start,
       count(*) AS records, {count_where("email_provider IS NULL")} AS null_providers,
       {count_where("country IS NULL")} AS null_countries,
       {count_where(f"{IS_VALID_PROVIDER} AND {IS_VALID_COUNTRY}")} AS valid_records,
       valid_records / count(*) AS valid_share
FROM masked GROUP BY 1"""
