"""DuckDB reference queries that define the expected output of the privacy checks."""

from string import ascii_lowercase, ascii_uppercase

from veilmart.functions.sql import (
    AS_OF,
    IS_FULLY_MASKED,
    MASK_CHECKS,
    PROVIDER,
    count_where,
    share,
    total,
)
from veilmart.load.sql import VERSIONED_CTE
from veilmart.models.sql import STAGED_CTE


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


PII_MASKING_AUDIT = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count,
               {count_where(f"NOT {check}")} AS unmasked,
               {share(count_where(check), "count(*)")} AS masked_share,
               min(id) FILTER (NOT {check}) AS first_id
        FROM persons"""
    for name, check in {**MASK_CHECKS, "all": IS_FULLY_MASKED}.items()
)

PII_LEAK_SCAN = f"""
WITH clear AS (
    SELECT *, unnest(['email_provider', 'country']) AS column_name,
           unnest([{PROVIDER}, address.country]) AS shown
    FROM raw_persons),
compared AS (
    SELECT *, unnest(['firstname', 'lastname', 'street', 'city']) AS field,
           trim(unnest([firstname, lastname, address.street, address.city]), ' ') AS secret
    FROM clear)
SELECT DISTINCT seq, column_name, field, id FROM compared
WHERE length(secret) >= 4 AND contains({_ascii_lower_sql("shown")}, {_ascii_lower_sql("secret")})"""

REIDENTIFICATION_RISK = f"""
WITH classes AS (
    SELECT country, count(*) AS n
    FROM persons GROUP BY country, age, email_provider, masked_zipcode)
SELECT country, {total("n")} AS persons, count(*) AS classes, min(n) AS smallest_class,
       {count_where("n = 1")} AS unique_persons, {total("if(n < 5, n, 0)")} AS at_risk,
       at_risk / sum(n) AS at_risk_share
FROM classes GROUP BY country"""

K_ANONYMOUS_RELEASE = f"""
WITH {STAGED_CTE},
level0 AS (
    SELECT *, count(*) OVER (PARTITION BY age, country, email_provider, masked_zipcode) AS n0
    FROM staged),
level1 AS (
    SELECT *, count(*) OVER (PARTITION BY age, country, email_provider) AS n1
    FROM level0 WHERE n0 < 5),
level2 AS (
    SELECT *, count(*) OVER (PARTITION BY age_group, country, email_provider) AS n2
    FROM level1 WHERE n1 < 5),
level3 AS (
    SELECT *, count(*) OVER (PARTITION BY age_group, country) AS n3 FROM level2 WHERE n2 < 5),
level4 AS (SELECT *, count(*) OVER (PARTITION BY age_group) AS n4 FROM level3 WHERE n3 < 5),
described(round_no, age_label, country, email_provider, masked_zipcode, persons) AS (
    SELECT 0, CAST(age AS VARCHAR), country, email_provider, masked_zipcode, n0 FROM level0 UNION
    SELECT 1, CAST(age AS VARCHAR), country, email_provider, NULL, n1 FROM level1 UNION
    SELECT 2, age_group, country, email_provider, NULL, n2 FROM level2 UNION
    SELECT 3, age_group, country, NULL, NULL, n3 FROM level3 UNION
    SELECT 4, age_group, NULL, NULL, NULL, n4 FROM level4)
SELECT * FROM described WHERE persons >= 5"""

REPAIR_MASKING = f"""
SELECT id,
       [name FOR name IN [
           {", ".join(f"if({check}, NULL, '{name}')" for name, check in MASK_CHECKS.items())}
        ] IF name IS NOT NULL] AS repaired,
       if({MASK_CHECKS["masked_zipcode"]}, masked_zipcode, concat(masked_zipcode[1:2], '***'))
           AS masked_zipcode
FROM persons WHERE NOT {IS_FULLY_MASKED}"""

_IDENTIFIERS_SQL = f"""unnest([
    'id:' || id,
    CASE WHEN regexp_matches(trim(email, ' '), '(?s)^[^@]+@.')
         THEN 'email:' || {_ascii_lower_sql("trim(email, ' ')")} END,
    CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7
         THEN 'phone:' || regexp_replace(phone, '[^0-9]', '', 'g') END]) AS value"""

ERASE_PERSONS = f"""
WITH {VERSIONED_CTE},
shown AS (SELECT seq, id, birthday, {_IDENTIFIERS_SQL} FROM records),
shared AS (SELECT value FROM shown GROUP BY value HAVING count(DISTINCT birthday) > 5),
asked AS (SELECT request_id, {_IDENTIFIERS_SQL} FROM erasure_requests),
own AS (FROM asked ANTI JOIN shared USING (value)),
leads AS (
    FROM (FROM own UNION SELECT request_id, 'id:' || id FROM own JOIN shown USING (value))
    ANTI JOIN shared USING (value)),
erased AS (SELECT DISTINCT request_id, seq FROM leads JOIN shown USING (value))
SELECT request_id,
    (SELECT count(*) FROM erased WHERE request_id = this.request_id) AS landed_records,
    (SELECT count(DISTINCT (id, version)) FROM erased JOIN numbered USING (seq)
     WHERE request_id = this.request_id) AS history_versions,
    (SELECT count(*) FROM leads JOIN persons ON value = 'id:' || persons.id
     WHERE request_id = this.request_id) AS stored_persons,
    request_id IN (SELECT request_id FROM asked JOIN shared USING (value)) AS needs_review
FROM (SELECT request_id FROM erasure_requests) AS this"""

EXPIRE_LANDED_RECORDS = f"""
WITH aged AS (
    SELECT *, epoch_us(fetched_at) < epoch_us(TIMESTAMP '{AS_OF}' - INTERVAL 90 DAYS) AS expired
    FROM raw_persons)
SELECT load_id, count(DISTINCT seq) FILTER (WHERE expired) AS archived,
       {count_where("expired")} AS rows_deleted, {count_where("NOT expired")} AS rows_kept,
       min(fetched_at) FILTER (WHERE NOT expired) AS oldest_kept
FROM aged GROUP BY load_id"""
