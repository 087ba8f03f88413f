"""PII masking that retains only a record's age, email provider, country and zipcode prefix."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from veilmart.functions.ages import calendar_year_age, birth_date, stored_label
from veilmart.functions.masks import (
    build_constant_masks,
    email_provider,
    masked_zipcode,
)
from veilmart.sources.schemas import PERSONS


def record_age(as_of: date) -> Column:
    """Return the calendar-year age the load stores; null if the birthday is missing or invalid."""
    return calendar_year_age(birth_date(col("birthday")), as_of)


def unmasked_columns() -> list[Column]:
    """Return the string columns retained after masking, aliased to their persons table names."""
    return [
        email_provider(col("email")).alias("email_provider"),
        col("address.country").alias("country"),
        masked_zipcode(col("address.zipcode")).alias("masked_zipcode"),
    ]


def to_compact_persons(
    records: DataFrame, as_of: date, *keep_cols: str | Column
) -> DataFrame:
    """Select ``keep_cols``, the id, and the four attributes that vary between masked persons.

    Jobs shuffle this narrow, PII-free projection and call ``expand_compact_persons`` last.
    """
    return records.select(
        *keep_cols, "id", record_age(as_of).alias("age"), *unmasked_columns()
    )


def expand_compact_persons(compact_persons: DataFrame, *keep_cols: str) -> DataFrame:
    """Expand ``to_compact_persons`` output to ``keep_cols`` plus the full persons schema."""
    expanded = compact_persons.withColumns(
        {"age_group": stored_label(col("age")), **build_constant_masks()}
    )
    return expanded.select(*keep_cols, *PERSONS.names)


def mask(records: DataFrame, as_of: date, *keep_cols: str) -> DataFrame:
    """Mask every record and project it to the persons schema. Supports streaming DataFrames."""
    return expand_compact_persons(
        to_compact_persons(records, as_of, *keep_cols), *keep_cols
    )
