"""Validate raw records against the persons table's constraints and the staging model's tests."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from veilmart.functions.ages import is_bad_birthday
from veilmart.operators.reshape import any_of, matching_labels
from veilmart.storage import Workspace


def deduplicate_records(records: DataFrame, *columns: str | Column) -> DataFrame:
    """Return distinct rows of ``seq`` and the given columns, or of all columns by default."""
    return (records.select("seq", *columns) if columns else records).distinct()


def load_error_conditions() -> dict[str, Column]:
    """Return the error conditions that block a record from loading into the persons table."""
    return {"null_id": isnull("id"), "bad_birthday": is_bad_birthday(col("birthday"))}


def staging_error_conditions() -> dict[str, Column]:
    """Return the error conditions that let a record load but fail a not-null test if staged."""
    return {"null_email": isnull("email"), "null_country": isnull("address.country")}


def is_loadable() -> Column:
    """Return whether a record can be loaded into the persons table."""
    return ~any_of(load_error_conditions().values())


def exceeds_32_bits(number: Column) -> Column:
    """Return whether an id would overflow a 32-bit key. False for a null id."""
    return number.isNotNull() & number.try_cast("int").isNull()


def find_invalid_records(
    records: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return the distinct records that match any error condition, with all their ``reasons``."""
    invalid_records = deduplicate_records(records.filter(any_of(conditions.values())))
    return invalid_records.withColumn("reasons", matching_labels(conditions))


def quarantine(workspace: Workspace, records: DataFrame) -> DataFrame:
    """Split raw records into the ``quarantine`` and ``clean`` tables and return ``quarantine``."""
    conditions = load_error_conditions() | staging_error_conditions()
    workspace.table("clean").replace(
        deduplicate_records(records.filter(~any_of(conditions.values())))
    )
    invalid_records = find_invalid_records(records, conditions).withColumn(
        "blocks_load", ~is_loadable()
    )
    return workspace.table("quarantine").replace(invalid_records)
