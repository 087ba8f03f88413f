"""DuckDB reference SQL defining the expected results of the reports."""

from veilmart.functions.sql import IN_COUNTRY, IS_GMAIL, count_where, percentage
from veilmart.models.sql import STAGED_CTE
from veilmart.quality.sql import QUALITY_FIELD_METRICS, QUALITY_SUMMARY


def _headline_metric_sql(segment_filter: str) -> str:
    user_count = count_where(f"{segment_filter} AND {IS_GMAIL}")
    return f"coalesce({percentage(user_count, count_where(segment_filter))}, 0)"


HEADLINE_COLUMNS = f"""{_headline_metric_sql(IN_COUNTRY)} AS gmail_germany,
    {_headline_metric_sql("age > 60")} AS gmail_over_60"""

TOP_COUNTRIES_CTE = f"""leaders AS (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, country NULLS LAST) AS INTEGER)
           AS position, country, count(*) AS gmail_users
    FROM staged WHERE {IS_GMAIL} GROUP BY country QUALIFY position <= 3)"""

TOP_COUNTRIES = f"WITH {STAGED_CTE}, {TOP_COUNTRIES_CTE} SELECT * FROM leaders"

GMAIL_HEADLINE_FIGURES = f"""
WITH {STAGED_CTE}, figures AS (SELECT {HEADLINE_COLUMNS} FROM staged)
SELECT metric, percentage, percentage || '%' AS shown
FROM figures UNPIVOT (percentage FOR metric IN (gmail_germany, gmail_over_60))"""

GENERATE_REPORT = f"""
SELECT 'top_' || position AS metric, country AS label, CAST(gmail_users AS DOUBLE) AS value
FROM ({TOP_COUNTRIES})
UNION ALL
SELECT metric, NULL, percentage FROM ({GMAIL_HEADLINE_FIGURES})
UNION ALL
SELECT field || unnest(['_completeness', '_uniqueness', '_validity']), NULL,
       unnest([completeness, uniqueness, format_validity])
FROM ({QUALITY_FIELD_METRICS})
UNION ALL
SELECT unnest(['total_records', 'valid_records', 'overall_score']), NULL,
       unnest([total_records, valid_records, overall_score])
FROM ({QUALITY_SUMMARY})"""
