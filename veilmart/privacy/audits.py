"""Audits for residual PII: unmasked stored values and leaks through cleartext columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, struct, trim, when

from veilmart.functions.masks import email_provider, is_fully_masked, build_mask_checks
from veilmart.functions.numbers import share
from veilmart.functions.text import ascii_lower
from veilmart.operators.reshape import explode_rows

# Maps each PII field to its column path in a landed record.
PII_FIELDS = {
    "firstname": "firstname",
    "lastname": "lastname",
    "street": "address.street",
    "city": "address.city",
}
# Shorter values match inside unrelated words and cause false positives.
MIN_LEAK_LENGTH = 4


def audit_masking(persons: DataFrame) -> DataFrame:
    """Count unmasked rows for each masked column, and overall in an ``all`` row."""
    checks = build_mask_checks() | {"all": is_fully_masked()}
    agg_exprs = [
        struct(
            count_if(~is_masked).alias("rows"),
            F.min(when(~is_masked, col("id"))).alias("first_id"),
        )
        for is_masked in checks.values()
    ]
    totals = persons.agg(count("*"), *agg_exprs).toDF("row_count", *checks)
    row_count = col("row_count")
    rows = [
        {
            "column_name": name,
            "row_count": row_count,
            "unmasked": col(name)["rows"],
            "masked_share": share(row_count - col(name)["rows"], row_count),
            "first_id": col(name)["first_id"],
        }
        for name in checks
    ]
    return totals.select(explode_rows(rows))


def leaks(records: DataFrame) -> DataFrame:
    """Find the PII fields of each record that would leak through its email provider or country."""
    clear_cols = {
        "email_provider": email_provider(col("email")),
        "country": col("address.country"),
    }
    pii_cols = {name: trim(path) for name, path in PII_FIELDS.items()}
    lowercased = [
        ascii_lower(expr).alias(name) for name, expr in (clear_cols | pii_cols).items()
    ]
    checks = [
        {
            "column_name": column,
            "field": field,
            "leaks": col(column).contains(col(field))
            & (length(field) >= MIN_LEAK_LENGTH),
        }
        for column in clear_cols
        for field in pii_cols
    ]
    results = records.select("seq", "id", *lowercased).select(
        "seq", explode_rows(checks), "id"
    )
    return results.filter("leaks").drop("leaks").distinct()
