"""DuckDB reference SQL for age quantiles, the only estimate with an exact result."""

APPROX_AGE_QUANTILES = """
WITH countries AS (
    SELECT country, count(*) AS persons, list(age ORDER BY age) AS ages
    FROM persons WHERE age IS NOT NULL GROUP BY country)
SELECT country, persons, ages[(persons + 9) // 10] AS p10, ages[(persons + 1) // 2] AS p50,
       ages[(persons * 9 + 9) // 10] AS p90
FROM countries"""
