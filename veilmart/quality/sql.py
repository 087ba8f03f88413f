"""DuckDB reference SQL defining the expected results of the data tests and quality metrics."""

from veilmart.functions.sql import (
    BIRTH_DATE,
    IS_FULLY_MASKED,
    IS_VALID_COUNTRY,
    IS_VALID_PROVIDER,
    count_where,
    share,
    total,
)
from veilmart.load.sql import RECORDS_CTE
from veilmart.models.sql import STAGED_CTE

AGE_BUCKET_LABELS = "('[18-20]', '[21-30]', '[31-40]', '[41-50]', '[51-60]', '[61-80]')"

FIELD_SCORES_CTE = "field_scores AS ({})".format(
    " UNION ALL ".join(
        f"""SELECT '{field}' AS field, {position} AS position,
                   {share(f"count({field})", "count(*)")} AS completeness,
                   {share(f"count(DISTINCT {field})", f"count({field})")} AS uniqueness,
                   {share(count_where(rule), "count(*)")} AS validity
            FROM staged"""
        for position, field, rule in [
            (1, "email_provider", IS_VALID_PROVIDER),
            (2, "country", IS_VALID_COUNTRY),
            (3, "age_group", "true"),
        ]
    )
)

RUN_DATA_TESTS = f"""
WITH {STAGED_CTE},
tests(test_name, column_name, failures) AS (
    SELECT 'not_null', 'email_provider', count(*) - count(email_provider) FROM staged UNION ALL
    SELECT 'not_null', 'age_group', count(*) - count(age_group) FROM staged UNION ALL
    SELECT 'not_null', 'country', count(*) - count(country) FROM staged UNION ALL
    SELECT 'accepted_values', 'age_group', count(DISTINCT age_group) FROM staged
    WHERE age_group NOT IN {AGE_BUCKET_LABELS})
SELECT *, failures = 0 AS passed, max(failures) OVER () = 0 AS gate_open FROM tests"""

FAILING_TEST_ROWS = f"""
WITH {STAGED_CTE}
SELECT id, 'email_provider' AS column_name, age FROM staged WHERE email_provider IS NULL
UNION ALL
SELECT id, 'country', age FROM staged WHERE country IS NULL"""

ACCEPTED_VALUES_CHECK = rf"""
SELECT age_group AS value, count(*) AS records,
       age_group = '[60+]' OR regexp_full_match(age_group, '\[[0-9]+-[0-9]+\]') AS well_formed
FROM persons WHERE age_group NOT IN {AGE_BUCKET_LABELS} GROUP BY age_group"""

STAGING_BOUNDARY_TEST = f"""
WITH {STAGED_CTE}
SELECT persons.age, count(*) AS persons, count(staged.id) AS staged, staged.age_group
FROM persons LEFT JOIN staged USING (id) GROUP BY ALL"""

QUALITY_FIELD_METRICS = f"""
WITH {STAGED_CTE}, {FIELD_SCORES_CTE}
SELECT * EXCLUDE (validity), ceil(validity) AS format_validity FROM field_scores"""

QUALITY_SUMMARY = f"""
WITH {STAGED_CTE}, {FIELD_SCORES_CTE}
SELECT (SELECT count(*) FROM staged) AS total_records,
       (SELECT count(*) FROM staged) AS valid_records, CAST(1 AS DOUBLE) AS pii_masking,
       (sum(completeness + uniqueness + ceil(validity)) + 1) / 10 AS overall_score,
       printf('%.2f%%', overall_score * 100) AS shown
FROM field_scores"""

QUALITY_PROFILE_MEASURED = f"""
WITH {STAGED_CTE}, {FIELD_SCORES_CTE},
masking AS (SELECT {share(count_where(IS_FULLY_MASKED), "count(*)")} FROM persons),
nine_scores AS (SELECT sum(completeness + uniqueness + validity) FROM field_scores)
SELECT count(*) AS total_records,
       {count_where(f"{IS_VALID_PROVIDER} AND {IS_VALID_COUNTRY}")} AS valid_records,
       {share(count_where(IS_VALID_PROVIDER), "count(*)")} AS provider_validity,
       {share(count_where(IS_VALID_COUNTRY), "count(*)")} AS country_validity,
       (FROM masking) AS pii_masking, ((FROM nine_scores) + (FROM masking)) / 10 AS overall_score
FROM staged"""

INVALID_VALUE_REPORT = f"""
WITH {STAGED_CTE},
invalid(field, value, fault, id) AS (
    SELECT 'email_provider', email_provider, 'pattern', id FROM staged WHERE NOT {IS_VALID_PROVIDER}
    UNION ALL
    SELECT 'country', country, 'digits', id FROM staged WHERE NOT {IS_VALID_COUNTRY})
SELECT field, value,
       CASE WHEN value IS NULL THEN 'null' WHEN value = '' THEN 'empty' ELSE fault END AS reason,
       count(*) AS records, min(id) AS first_id
FROM invalid GROUP BY ALL"""

QUALITY_BY_LOAD = f"""
WITH {RECORDS_CTE}
SELECT load_id, count(*) AS records,
       count(email_provider) / count(*) AS provider_completeness,
       count(country) / count(*) AS country_completeness,
       count(birthday) / count(*) AS birthday_completeness,
       {count_where(IS_VALID_PROVIDER)} / count(*) AS provider_validity,
       {count_where(IS_VALID_COUNTRY)} / count(*) AS country_validity,
       count({BIRTH_DATE}) / count(*) AS birthday_validity,
       {share("count(DISTINCT records.id)", "count(records.id)")} AS id_uniqueness
FROM records JOIN masked USING (seq, load_id) GROUP BY load_id"""

RAW_COLUMN_PROFILE = f"WITH {RECORDS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{field}' AS field, {total("n")} AS records,
               {total("if(value IS NULL, n, 0)")} AS nulls,
               {total("if(trim(value, ' ') = '', n, 0)")} AS blanks,
               count(value) AS distinct_values,
               coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
               CAST(max(length(value)) AS INTEGER) AS max_length
        FROM (SELECT {field} AS value, count(*) AS n FROM records GROUP BY 1)"""
    for field in (
        *("firstname", "lastname", "email", "phone", "birthday", "gender"),
        *("address.street", "address.city", "address.country", "address.zipcode"),
    )
)

MONTHLY_DISTRIBUTION_DRIFT = f"""
WITH {RECORDS_CTE},
cells AS (
    SELECT CAST(date_trunc('month', timezone('UTC', fetched_at)) AS DATE) AS month,
           unnest(['email_provider', 'country', 'gender']) AS field,
           unnest([[email_provider], [country], [gender]]) AS value
    FROM records JOIN masked USING (seq, fetched_at)),
counts AS (
    SELECT field, month, value, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY field, month) AS part
    FROM cells GROUP BY field, month, value),
earlier AS (SELECT * REPLACE (CAST(month + INTERVAL 1 MONTH AS DATE) AS month) FROM counts)
SELECT field, month, {total("counts.n")} AS records, {total("earlier.n")} AS previous_records,
       sum(abs(coalesce(counts.part, 0) - coalesce(earlier.part, 0))) / 2 AS distance,
       {count_where("earlier.n IS NULL")} AS new_values
FROM counts FULL JOIN earlier USING (field, month, value)
GROUP BY field, month HAVING count(counts.n) > 0 AND count(earlier.n) > 0"""

LANDING_DELAYS = f"""
WITH {RECORDS_CTE},
delays AS (
    SELECT load_id, epoch_us(max(fetched_at) OVER (ORDER BY seq)) - epoch_us(fetched_at) AS behind
    FROM records)
SELECT behind // 86400000000 AS days_late, count(*) AS records, count(DISTINCT load_id) AS loads
FROM delays GROUP BY days_late"""


def _duplicate_keys_sql(relation: str, key: str) -> str:
    return f"SELECT {key} FROM {relation} GROUP BY ALL HAVING count(*) > 1"


def _orphan_keys_sql(child: str, column: str, parent: str, key: str) -> str:
    return f"SELECT {column} FROM {child} WHERE {column} NOT NULL EXCEPT SELECT {key} FROM {parent}"


def _null_rows_sql(table: str, *columns: str) -> str:
    return (
        f"FROM {table} WHERE {' OR '.join(f'{column} IS NULL' for column in columns)}"
    )


_INPUT_VIOLATION_QUERIES = {
    "fetch_runs": {
        "not_null": _null_rows_sql("fetch_runs", "run_id", "started_at"),
        "unique": _duplicate_keys_sql("fetch_runs", "run_id"),
    },
    "api_responses": {
        "not_null": _null_rows_sql(
            "api_responses", "run_id", "page_no", "attempt", "requested_at"
        ),
        "copies_agree": _duplicate_keys_sql(
            "(SELECT DISTINCT * FROM api_responses)", "run_id, page_no, attempt"
        ),
        "known_run_id": _orphan_keys_sql(
            "api_responses", "run_id", "fetch_runs", "run_id"
        ),
    },
    "raw_persons": {
        "not_null": _null_rows_sql("raw_persons", "seq", "load_id", "fetched_at"),
        "copies_agree": _duplicate_keys_sql(
            "(SELECT DISTINCT * FROM raw_persons)", "seq"
        ),
    },
    "persons": {
        "not_null": _null_rows_sql("persons", "id"),
        "unique": _duplicate_keys_sql("persons", "id"),
    },
    "match_labels": {
        "not_null": _null_rows_sql("match_labels", "pair_id", "seq_a", "seq_b"),
        "unique": _duplicate_keys_sql("match_labels", "pair_id"),
        "known_seq_a": _orphan_keys_sql("match_labels", "seq_a", "raw_persons", "seq"),
        "known_seq_b": _orphan_keys_sql("match_labels", "seq_b", "raw_persons", "seq"),
    },
}

CHECK_INPUT_TABLES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{test}' AS test_name, count(*) AS failures,
               count(*) = 0 AS passed
        FROM ({violations_sql})"""
    for table, tests in _INPUT_VIOLATION_QUERIES.items()
    for test, violations_sql in tests.items()
)
