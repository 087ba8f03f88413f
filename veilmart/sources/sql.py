"""DuckDB reference SQL that defines the expected results of the run and response queries."""

from veilmart.functions.sql import percentage, total


def _json_integer(value: str) -> str:
    return f"""CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST({value} ->> '$' AS BIGINT) END"""


RUNS = """
options AS (
    SELECT run_id, coalesce(gender, 'male') AS gender, coalesce(batch_size, 1000) AS batch_size,
           coalesce(total, 30000) AS total
    FROM fetch_runs),
checked_runs AS (
    SELECT *, CASE WHEN total < 1 THEN 'total' WHEN gender NOT IN ('male', 'female') THEN 'gender'
                   WHEN batch_size < 1 THEN 'batch_size' END AS error,
           CASE WHEN error IS NULL THEN (total - 1) // batch_size + 1 END AS pages
    FROM options),
valid_runs AS (SELECT * EXCLUDE (error) FROM checked_runs WHERE error IS NULL),
planned AS (SELECT *, unnest(range(pages)) AS page_no FROM valid_runs)"""

RESPONSES = f"""
bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc
    FROM (SELECT DISTINCT * FROM api_responses)),
answers AS (
    SELECT *, CASE WHEN json_type(doc, '$.data') = 'ARRAY'
                   THEN CAST(json_array_length(doc, '$.data') AS INTEGER) END AS size,
           coalesce(http_status BETWEEN 200 AND 299 AND size IS NOT NULL, false) AS usable
    FROM bodies),
elements AS (
    SELECT run_id, page_no, attempt, CAST(unnest(range(size)) AS INTEGER) AS pos,
           unnest(json_extract(doc, '$.data[*]')) AS element
    FROM answers WHERE usable),
unwrapped AS (
    SELECT run_id, page_no, attempt, pos, {_json_integer("(element -> '$.id')")} AS id,
           element ->> '$.firstname' AS firstname, element ->> '$.lastname' AS lastname,
           element ->> '$.email' AS email, element ->> '$.phone' AS phone,
           element ->> '$.birthday' AS birthday, element ->> '$.gender' AS gender,
           CASE WHEN json_type(element, '$.address') = 'OBJECT' THEN struct_pack(
               street := element ->> '$.address.street', city := element ->> '$.address.city',
               country := element ->> '$.address.country',
               zipcode := element ->> '$.address.zipcode') END AS address
    FROM elements),
fetched AS (
    SELECT run_id, page_no, min(attempt) AS attempt, arg_min(size, attempt) AS size
    FROM answers WHERE usable GROUP BY ALL)"""

LANDED = f"""{RUNS}, {RESPONSES},
landed AS (
    SELECT unwrapped.* EXCLUDE (attempt)
    FROM unwrapped JOIN fetched USING (run_id, page_no, attempt) JOIN valid_runs USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY page_no, pos) <= total)"""

VALIDATE_RUN_PARAMETERS = f"WITH {RUNS} SELECT * FROM checked_runs"

PLAN_PAGES = f"""
WITH {RUNS}
SELECT run_id, page_no, gender, batch_size AS quantity, page_no AS request_seed,
       CAST(least(batch_size, total - page_no * batch_size) AS INTEGER) AS wanted
FROM planned"""

PAGE_FETCH_OUTCOMES = f"""
WITH {RESPONSES},
deciding AS (
    SELECT *, sum(elapsed_ms) OVER (PARTITION BY run_id, page_no ORDER BY attempt) AS spent
    FROM answers
    QUALIFY row_number() OVER (
        PARTITION BY run_id, page_no ORDER BY usable DESC, if(usable, attempt, -attempt)) = 1)
SELECT run_id, page_no, attempt AS attempts,
       CASE WHEN usable THEN 'fetched' WHEN attempt >= 3 THEN 'failed'
            ELSE 'unfinished' END AS outcome,
       CASE WHEN usable THEN size END AS records,
       CASE WHEN usable THEN NULL WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status BETWEEN 200 AND 299 THEN 'bad_body' ELSE 'http_error' END AS error,
       CAST(coalesce(spent, 0) AS BIGINT) AS elapsed_ms
FROM deciding"""

PAGES_TO_REFETCH = f"""
WITH {RUNS}, {RESPONSES}
SELECT run_id, planned.page_no, gender, batch_size AS quantity, count(attempt) AS attempts_made,
       CASE WHEN attempts_made = 0 THEN 'never_requested' WHEN attempts_made < 3 THEN 'interrupted'
            ELSE 'exhausted' END AS reason
FROM planned LEFT JOIN answers USING (run_id, page_no)
GROUP BY 1, 2, 3, 4 HAVING NOT coalesce(bool_or(usable), false)"""

RETRY_EFFECTIVENESS = f"""
WITH {RESPONSES},
followed AS (
    SELECT attempt, elapsed_ms, if(usable, size, NULL) AS got,
           lag(CASE WHEN usable THEN 'usable' WHEN http_status IS NULL THEN 'timeout'
                    WHEN http_status BETWEEN 200 AND 299 THEN 'bad_body' ELSE 'http_error' END)
               OVER (PARTITION BY run_id, page_no ORDER BY attempt) AS after
    FROM answers)
SELECT attempt, after, count(*) AS requests, count(got) AS usable,
       {percentage("count(got)", "count(*)")} AS usable_percentage, {total("got")} AS records,
       {total("elapsed_ms")} AS elapsed_ms
FROM followed GROUP BY attempt, after"""

RESPONSE_ENVELOPE_AUDIT = f"""
WITH {RESPONSES}
SELECT http_status,
       CASE WHEN coalesce(body, '') = '' THEN 'none'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN size IS NULL THEN 'no_data' WHEN size = 0 THEN 'empty'
            ELSE 'records' END AS body_kind,
       {_json_integer("(doc -> '$.code')")} AS envelope_code,
       count(*) AS responses, {total("size")} AS records, usable AS accepted
FROM answers GROUP BY ALL"""

RUN_DELIVERY_SUMMARY = f"""
WITH {LANDED}
SELECT run_id, pages AS pages_planned,
       (SELECT count(*) FROM fetched WHERE run_id = run.run_id) AS pages_fetched,
       (SELECT {total("size")} FROM fetched WHERE run_id = run.run_id) AS records_fetched,
       (SELECT count(*) FROM landed WHERE run_id = run.run_id) AS records_kept,
       total - (SELECT count(*) FROM landed WHERE run_id = run.run_id) AS shortfall,
       (SELECT count(DISTINCT id) FROM landed WHERE run_id = run.run_id) AS distinct_ids,
       run_id NOT IN (SELECT run_id FROM landed) AS is_empty
FROM valid_runs AS run"""

RECORD_SCHEMA_DRIFT = f"""
WITH {RESPONSES},
objects AS (
    SELECT *, ['id', 'firstname', 'lastname', 'email', 'phone', 'birthday', 'gender', 'address',
               'address.street', 'address.city', 'address.country', 'address.zipcode'] AS known,
           if(json_type(element, '$.address') = 'OBJECT', (element -> '$.address'), '{{}}') AS place
    FROM elements WHERE json_type(element) = 'OBJECT'),
shapes AS (
    SELECT run_id, known,
           json_keys(element) || ['address.' || name FOR name IN json_keys(place)] AS names,
           json_type(element, '$.*') || json_type(place, '$.*') AS kinds
    FROM objects),
fields AS (
    SELECT run_id, known, unnest(names) AS field, unnest(kinds) AS kind FROM shapes
    UNION ALL
    SELECT run_id, known, unnest([name FOR name IN known IF name NOT IN names]), 'ABSENT'
    FROM shapes)
SELECT field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS records, count(DISTINCT run_id) AS runs, field IN known AS declared
FROM fields GROUP BY ALL"""

LAND_RAW_PERSONS = f"WITH {LANDED} SELECT * FROM landed"
