"""Expressions for masking PII and validating masked values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    lit,
    substring,
    substring_index,
    when,
)

# These columns are fully redacted with asterisks, while zipcodes keep a short prefix.
REDACTED_COLUMNS = ("masked_name", "masked_contact", "masked_city", "masked_address")
REDACTION_MASK = "****"
ZIPCODE_MASK = "***"
ZIPCODE_PREFIX_LENGTH = 2


def email_provider(email: Column) -> Column:
    """Extract the text between the first ``@`` and any second; empty without ``@``, null for null.

    Equivalent to ``split_part(email, '@', 2)``, but avoids compiling a pattern for every row.
    """
    domain = substring_index(substring_index(email, "@", 2), "@", -1)
    return when(email.contains("@"), domain).when(email.isNotNull(), "")


def masked_zipcode(zipcode: Column) -> Column:
    """Return the zipcode prefix followed by the mask, or only the mask if the zipcode is missing."""
    return concat_ws(
        "", substring(zipcode, 1, ZIPCODE_PREFIX_LENGTH), lit(ZIPCODE_MASK)
    )


def build_constant_masks() -> dict[str, Column]:
    """Build the masked columns of the persons table that are constant across rows."""
    return {name: lit(REDACTION_MASK) for name in REDACTED_COLUMNS} | {
        "location_masked": lit(True)
    }


def build_mask_checks() -> dict[str, Column]:
    """Build a check for each masked column of the persons table. Null values always fail."""
    zipcode = col("masked_zipcode")
    has_valid_length = length(zipcode) <= ZIPCODE_PREFIX_LENGTH + len(ZIPCODE_MASK)
    checks = {name: col(name) == REDACTION_MASK for name in REDACTED_COLUMNS}
    checks["masked_zipcode"] = zipcode.endswith(ZIPCODE_MASK) & has_valid_length
    checks["location_masked"] = col("location_masked")
    return {name: check.eqNullSafe(True) for name, check in checks.items()}


def is_fully_masked() -> Column:
    """Return whether a row of the persons table passes every mask check."""
    all_passed = lit(True)
    for check in build_mask_checks().values():
        all_passed &= check
    return all_passed
