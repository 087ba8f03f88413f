"""Format validation for staging fields. Each rule returns true or false; null input is invalid."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, length

# Patterns are matched against the entire value. A country must not match DIGITS_PATTERN.
PROVIDER_PATTERN = r"[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
AGE_LABEL_PATTERN = r"\[[0-9]+-[0-9]+\]|\[60\+\]"
DIGITS_PATTERN = r"[0-9]+"


def is_full_match(value: Column, pattern: str) -> Column:
    """Check for a full regex match. Uses ``\\z`` because ``$`` allows a trailing newline."""
    return value.isNotNull() & value.rlike(rf"\A(?:{pattern})\z")


def is_provider(value: Column) -> Column:
    """Check for a hostname with a top-level domain of at least two letters."""
    return is_full_match(value, PROVIDER_PATTERN)


def is_country(value: Column) -> Column:
    """Check for a non-empty string that is not all digits."""
    return (
        value.isNotNull() & (length(value) > 0) & ~is_full_match(value, DIGITS_PATTERN)
    )


def is_age_label(value: Column) -> Column:
    """Check for a bracketed age range or the open-ended label."""
    return is_full_match(value, AGE_LABEL_PATTERN)


# Rules by staging field, in dashboard display order.
FORMAT_RULES: dict[str, Callable[[Column], Column]] = {
    "email_provider": is_provider,
    "country": is_country,
    "age_group": is_age_label,
}


def is_valid_record() -> Column:
    """Check that a row's provider and country are valid. Staged age buckets are always valid."""
    return is_provider(col("email_provider")) & is_country(col("country"))
