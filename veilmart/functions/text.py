"""String normalization and hashing for matching names and contact details."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    instr,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    translate,
    trim,
    when,
)

MIN_PHONE_DIGITS = 7


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``translate`` is slow, so pure ASCII strings use ``lower``."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def comparable_email(email: Column) -> Column:
    """Trim and lowercase an email; null unless there is text on both sides of the first ``@``."""
    trimmed = trim(email)
    return when(
        instr(trimmed, "@").between(2, length(trimmed) - 1), ascii_lower(trimmed)
    )


def comparable_phone(phone: Column) -> Column:
    """Strip non-digits from a phone number; null if fewer than ``MIN_PHONE_DIGITS`` remain."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)


def fingerprint(*values: Column) -> Column:
    """Return the SHA-256 hex digest of the values.

    Each value is length-prefixed so that null differs from an empty string and the boundaries
    between values are unambiguous.
    """
    strings = [value.cast("string") for value in values]
    length_prefixed = [
        concat(length(text).cast("string"), lit(":"), text) for text in strings
    ]
    return sha2(concat(*[coalesce(part, lit("-")) for part in length_prefixed]), 256)
