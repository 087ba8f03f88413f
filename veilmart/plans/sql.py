"""DuckDB reference queries that define the expected output of the end-to-end jobs."""

from veilmart.functions.sql import IS_LOADABLE, count_where
from veilmart.load.sql import MASKED_SELECT_LIST, RECORDS_CTE
from veilmart.models.sql import build_staged_cte
from veilmart.reports.sql import HEADLINE_COLUMNS, TOP_COUNTRIES_CTE
from veilmart.sources.sql import LANDED

INGESTED_CTE = f"""{LANDED},
refused AS (SELECT run_id FROM landed WHERE NOT {IS_LOADABLE}),
ingested AS (
    SELECT DISTINCT ON (run_id, id) run_id, {MASKED_SELECT_LIST}
    FROM landed ANTI JOIN refused USING (run_id) ORDER BY run_id, id, page_no, pos)"""

INGEST_PERSONS = f"WITH {INGESTED_CTE} SELECT * FROM ingested"

FULL_REFRESH = f"""
WITH {INGESTED_CTE}, {build_staged_cte("ingested")},
statuses AS (
    SELECT run_id, CASE
        WHEN error IS NOT NULL THEN 'bad_options'
        WHEN run_id NOT IN (SELECT run_id FROM landed) THEN 'no_data'
        WHEN run_id IN (FROM refused) THEN 'load_failed'
        WHEN run_id IN (SELECT run_id FROM staged WHERE email_provider IS NULL OR country IS NULL)
            THEN 'tests_failed'
        ELSE 'reported' END AS status
    FROM checked_runs),
reports AS (
    SELECT run_id, count(id) AS total_records, {HEADLINE_COLUMNS}
    FROM statuses LEFT JOIN staged USING (run_id) WHERE status = 'reported' GROUP BY run_id)
SELECT * FROM statuses LEFT JOIN reports USING (run_id)"""

REBUILD_FROM_LANDED = f"""
WITH {RECORDS_CTE}, {build_staged_cte("firsts")}, {TOP_COUNTRIES_CTE}
SELECT (SELECT count(*) FROM records WHERE NOT {IS_LOADABLE}) AS quarantined,
       (SELECT count(*) FROM firsts) AS persons, count(*) AS staged,
       {count_where("email_provider IS NULL")} AS null_providers,
       {count_where("country IS NULL")} AS null_countries,
       null_providers + null_countries = 0 AS published, {HEADLINE_COLUMNS},
       (SELECT coalesce(list(country ORDER BY position), []) FROM leaders) AS top_countries
FROM staged"""

RESUME_LOAD = f"""
WITH {RECORDS_CTE}
SELECT DISTINCT ON (id) id, load_id, * EXCLUDE (id, load_id, seq, fetched_at)
FROM loadable ORDER BY id, load_id, seq"""

ACCUMULATE_RUNS = f"""
WITH RECURSIVE {LANDED},
loads AS (
    SELECT run_id, count(*) AS size, list(DISTINCT id) AS ids, bool_and({IS_LOADABLE}) AS sound
    FROM landed GROUP BY run_id),
turns AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY started_at, run_id) AS turn
    FROM (SELECT run_id, started_at FROM fetch_runs) JOIN checked_runs USING (run_id)
        LEFT JOIN loads USING (run_id)),
played(turn, loaded, stored) AS (
    SELECT 0::BIGINT, false, []::BIGINT[]
    UNION ALL
    SELECT turns.turn, coalesce(sound AND NOT list_has_any(ids, stored), false) AS fits,
           CASE WHEN fits THEN stored || ids ELSE stored END
    FROM played JOIN turns ON turns.turn = played.turn + 1)
SELECT run_id,
       CASE WHEN error IS NOT NULL THEN 'bad_options' WHEN size IS NULL THEN 'no_data'
            WHEN NOT sound THEN 'load_failed' WHEN loaded THEN 'loaded' ELSE 'key_conflict'
       END AS status,
       coalesce(size, 0) AS landed, CASE WHEN loaded THEN len(ids) ELSE 0 END AS inserted,
       len(stored) AS persons_after
FROM turns JOIN played USING (turn)"""

CLEAN_WORKSPACE = """
SELECT 'landed' AS item, count(*) AS rows_before, count(*) AS rows_left, false AS removed
FROM raw_persons
UNION ALL SELECT 'persons', count(*), 0, true FROM persons
UNION ALL
SELECT unnest(['stg_persons', 'persons_email_usage', 'persons_age_groups', 'persons_location']),
       NULL, NULL, true"""
