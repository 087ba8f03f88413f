"""DuckDB reference SQL that defines the expected results of the load queries."""

from veilmart.functions.sql import (
    AGE,
    AS_OF,
    IS_INVALID_BIRTHDAY,
    BIRTH_DATE,
    IS_LOADABLE,
    PROVIDER,
    bucket,
    count_where,
    share,
)
from veilmart.sources.schemas import PERSONS

MASKED_SELECT_LIST = f"""id, {AGE} AS age,
    CASE WHEN age >= 60 THEN '[60+]' ELSE '[' || age || '-' || (age + 9) || ']' END AS age_group,
    {PROVIDER} AS email_provider, '****' AS masked_name, '****' AS masked_contact,
    address.country AS country, '****' AS masked_city, '****' AS masked_address,
    coalesce(address.zipcode[1:2], '') || '***' AS masked_zipcode, true AS location_masked"""

RECORDS_CTE = f"""
records AS (SELECT DISTINCT * FROM raw_persons),
masked AS (SELECT seq, load_id, fetched_at, {MASKED_SELECT_LIST} FROM records),
loadable AS (SELECT seq, load_id, fetched_at, {MASKED_SELECT_LIST} FROM records WHERE {IS_LOADABLE}),
firsts AS (SELECT DISTINCT ON (id) * FROM loadable ORDER BY id, seq),
latest AS (SELECT DISTINCT ON (id) * FROM loadable ORDER BY id, fetched_at DESC, seq DESC)"""

PERSON_COLUMNS = "* EXCLUDE (seq, load_id, fetched_at)"

MASK_RECORDS = f"SELECT seq, {MASKED_SELECT_LIST} FROM raw_persons"

QUARANTINE_RAW_RECORDS = f"""
SELECT DISTINCT seq, load_id, id,
       [reason FOR reason IN [
           if(id IS NULL, 'null_id', NULL), if({IS_INVALID_BIRTHDAY}, 'bad_birthday', NULL),
           if(email IS NULL, 'null_email', NULL), if(address.country IS NULL, 'null_country', NULL)
        ] IF reason IS NOT NULL] AS reasons,
       NOT {IS_LOADABLE} AS blocks_load
FROM raw_persons WHERE len(reasons) > 0"""

LOAD_MASKED_PERSONS = f"WITH {RECORDS_CTE} SELECT {PERSON_COLUMNS} FROM firsts"

APPEND_NEW_PERSONS = f"""
WITH {RECORDS_CTE}
SELECT *, false AS inserted FROM persons
UNION ALL
SELECT {PERSON_COLUMNS}, true FROM firsts ANTI JOIN persons USING (id)"""

UPSERT_PERSONS = f"""
WITH {RECORDS_CTE},
delivered AS (SELECT {PERSON_COLUMNS} FROM latest),
same AS (SELECT * FROM delivered INTERSECT SELECT * FROM persons)
SELECT *, 'kept' AS action FROM persons ANTI JOIN delivered USING (id)
UNION ALL
SELECT *, CASE WHEN id IN (SELECT id FROM same) THEN 'unchanged'
               WHEN id IN (SELECT id FROM persons) THEN 'updated' ELSE 'inserted' END
FROM delivered"""

UPSERT_PREVIEW = f"""
WITH {RECORDS_CTE},
cells AS (
    SELECT unnest({PERSONS.names[1:]}) AS column_name,
           unnest([{", ".join(f"persons.{name}::VARCHAR" for name in PERSONS.names[1:])}]) AS old,
           unnest([{", ".join(f"latest.{name}::VARCHAR" for name in PERSONS.names[1:])}]) AS new, id
    FROM persons JOIN latest USING (id))
SELECT column_name, count(id) FILTER (old IS NOT DISTINCT FROM new) AS unchanged,
       {count_where("old <> new")} AS changed, count(new) FILTER (old IS NULL) AS filled,
       count(old) FILTER (new IS NULL) AS blanked
FROM (SELECT unnest({PERSONS.names[1:]}) AS column_name) LEFT JOIN cells USING (column_name)
GROUP BY column_name"""

VERSIONED_CTE = f"""{RECORDS_CTE},
steps AS (
    SELECT *, [email_provider, country, masked_zipcode] AS state,
           state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY fetched_at, seq)
               AS starts
    FROM masked WHERE id IS NOT NULL),
numbered AS (
    SELECT *, {count_where("starts")} OVER (PARTITION BY id ORDER BY fetched_at, seq) AS version
    FROM steps)"""

PERSON_HISTORY = f"""
WITH {VERSIONED_CTE}
SELECT id, version, email_provider, country, masked_zipcode, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       valid_to IS NULL AS is_current, count(*) AS records
FROM numbered GROUP BY 1, 2, 3, 4, 5"""

PUBLISH_PERSONS_BY_COUNTRY = """
SELECT country, count(*) AS persons, count(DISTINCT email_provider) AS providers,
       count(DISTINCT age_group) AS age_groups, min(id) AS min_id, max(id) AS max_id
FROM persons GROUP BY country"""

DEDUPE_BY_ID = """
SELECT DISTINCT ON (id) id, seq, firstname, lastname, email, phone, birthday, gender, address,
       count(*) OVER (PARTITION BY id) AS row_count
FROM raw_persons ORDER BY id, seq"""

ID_COLLISION_AUDIT = f"""
WITH {RECORDS_CTE},
named AS (
    SELECT *, [email, birthday] AS who, first(who) OVER (PARTITION BY id ORDER BY seq) AS first_who
    FROM records WHERE id IS NOT NULL)
SELECT id, count(*) AS records, count(DISTINCT who) AS identities, count(DISTINCT load_id) AS loads,
       min(seq) AS first_seq, {count_where("who IS DISTINCT FROM first_who")} AS records_lost
FROM named GROUP BY id HAVING identities > 1"""

STRICT_LOAD_CHECK = f"""
WITH {RECORDS_CTE},
checked AS (SELECT *, id IN (SELECT id FROM persons) AS is_stored FROM records)
SELECT load_id, count(*) AS records, count(DISTINCT id) AS distinct_ids,
       {count_where("id IS NULL")} AS null_ids,
       count(DISTINCT id) FILTER (id NOT BETWEEN -2147483648 AND 2147483647) AS out_of_range_ids,
       count(DISTINCT id) FILTER (is_stored) AS stored_ids,
       {count_where(IS_INVALID_BIRTHDAY)} AS bad_birthdays,
       null_ids + out_of_range_ids + stored_ids + bad_birthdays = 0 AS accepted
FROM checked GROUP BY load_id"""

STAGING_FUNNEL = f"""
WITH {RECORDS_CTE},
fates AS (
    SELECT CASE WHEN row_number() OVER (PARTITION BY seq) > 1 THEN 1 WHEN id IS NULL THEN 2
                WHEN {IS_INVALID_BIRTHDAY} THEN 3 WHEN seq NOT IN (SELECT seq FROM firsts) THEN 4
                WHEN birthday IS NULL THEN 5 WHEN {AGE} < 18 THEN 6 WHEN {AGE} > 80 THEN 7
                ELSE 8 END AS reached
    FROM raw_persons),
steps(step, fate) AS (
    VALUES (1, 'repeated_row'), (2, 'null_id'), (3, 'bad_birthday'), (4, 'duplicate_id'),
           (5, 'no_age'), (6, 'under_18'), (7, 'over_80'), (8, 'staged'))
SELECT step, fate, count(reached) AS row_count,
       {share("count(reached)", "(SELECT count(*) FROM raw_persons)")} AS share
FROM steps LEFT JOIN fates ON reached = step GROUP BY step, fate"""

AGE_RULE_IMPACT = f"""
WITH {RECORDS_CTE},
ages AS (
    SELECT {AGE} AS age, age - if(birthday[6:] > '{AS_OF:%m-%d}', 1, 0) AS true_age
    FROM records WHERE {BIRTH_DATE} IS NOT NULL)
SELECT {bucket("age")} AS load_bucket, {bucket("true_age")} AS true_bucket, count(*) AS records,
       load_bucket <> true_bucket AS moved
FROM ages GROUP BY 1, 2"""

DECADE_AGE_GROUPS = f"""
WITH decades AS (
    SELECT age_group, age // 10 * 10 AS low,
           CASE WHEN age >= 60 THEN '[60+]'
                WHEN age >= 0 THEN '[' || low || '-' || (low + 9) || ']' END AS decade_group
    FROM persons)
SELECT decade_group, count(*) AS persons,
       {count_where("age_group IS DISTINCT FROM decade_group")} AS relabelled
FROM decades GROUP BY decade_group"""
