"""Primary key validation, since Parquet does not enforce constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, count, struct

from veilmart.errors import LoadValidationError


def find_key_violations(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with their row counts."""
    has_null = array_contains(array(*[col(key).isNull() for key in keys]), True)
    counts = rows.groupBy(*keys).agg(count("*").alias("row_count"))
    return counts.filter(has_null | (col("row_count") > 1))


def require_primary_key(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``LoadValidationError`` unless ``keys`` form a unique, non-null key."""
    violation_count, example = (
        find_key_violations(rows, keys).agg(count("*"), F.min(struct(*keys))).first()
    )
    if violation_count:
        raise LoadValidationError(
            f"{violation_count} keys would be null or stored twice, such as {example.asDict()}"
        )


def find_existing_keys(
    existing: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys in ``existing`` that also appear in the incoming ``rows``."""
    keys = list(keys)
    return existing.select(keys).join(rows.select(keys), keys, "left_semi")
