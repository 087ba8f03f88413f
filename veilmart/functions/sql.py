"""DuckDB SQL equivalents of the column expressions, used by each package's ``sql`` module.

Those modules are reference implementations that favor simplicity over scalability. Tests compare
query results against them; jobs never run them.
"""

from datetime import date

from veilmart.settings import Settings

# The SQL targets the example datasets, which use reserved hostnames and a fixed as-of date.
EXAMPLE_SETTINGS = Settings(provider="gmail.example", as_of=date(2024, 7, 1))
AS_OF = EXAMPLE_SETTINGS.as_of

BIRTH_DATE = """CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN TRY_CAST(birthday AS DATE) END"""
IS_INVALID_BIRTHDAY = f"(birthday IS NOT NULL AND {BIRTH_DATE} IS NULL)"
IS_LOADABLE = f"(id IS NOT NULL AND NOT {IS_INVALID_BIRTHDAY})"
AGE = f"CAST({AS_OF.year} - year({BIRTH_DATE}) AS INTEGER)"
PROVIDER = "CASE WHEN email IS NOT NULL THEN split_part(email, '@', 2) END"

IS_GMAIL = f"(email_provider = '{EXAMPLE_SETTINGS.provider}')"
IN_COUNTRY = f"(country = '{EXAMPLE_SETTINGS.country}')"
IS_VALID_PROVIDER = (
    r"(regexp_full_match(email_provider, '[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') IS TRUE)"
)
IS_VALID_COUNTRY = "coalesce(NOT regexp_full_match(country, '[0-9]*'), false)"

MASK_CHECKS = {
    "masked_name": "coalesce(masked_name = '****', false)",
    "masked_contact": "coalesce(masked_contact = '****', false)",
    "masked_city": "coalesce(masked_city = '****', false)",
    "masked_address": "coalesce(masked_address = '****', false)",
    "masked_zipcode": "coalesce(regexp_full_match(masked_zipcode, '(?s).{0,2}[*]{3}'), false)",
    "location_masked": "coalesce(location_masked, false)",
}
IS_FULLY_MASKED = f"({' AND '.join(MASK_CHECKS.values())})"


def bucket(age: str) -> str:
    """Return SQL for an age's staging bucket, or ``under_18``/``over_80`` if out of range."""
    return f"""CASE WHEN {age} < 18 THEN 'under_18' WHEN {age} < 21 THEN '[18-20]'
        WHEN {age} < 31 THEN '[21-30]' WHEN {age} < 41 THEN '[31-40]'
        WHEN {age} < 51 THEN '[41-50]' WHEN {age} < 61 THEN '[51-60]'
        WHEN {age} < 81 THEN '[61-80]' WHEN {age} > 80 THEN 'over_80' END"""


def count_where(condition: str) -> str:
    """Return SQL that counts the rows matching a condition."""
    return f"count(*) FILTER (WHERE {condition})"


def total(expr: str) -> str:
    """Return SQL for a BIGINT sum that is 0 for empty or all-null input."""
    return f"CAST(coalesce(sum({expr}), 0) AS BIGINT)"


def share(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio that is 0 on a zero denominator or null input."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def percentage(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half up to two decimals; null on a zero denominator."""
    return f"((({numerator}) * 100000 // nullif({denominator}, 0) + 5) // 10 / 100)"
