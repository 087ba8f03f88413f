"""Null-safe joins, and salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from veilmart.operators.skew import find_hot_keys, is_hot, hot_key_split_count

# Broadcasting this many 64-bit keys builds a hash table of about 64 MB in a single process.
MAX_BROADCAST_ROWS = 1_000_000

_SALT = "_salt"


def avoid_broadcast_if_large(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if ``rows`` is too large to broadcast. Triggers one count.

    Spark estimates size from compressed files, so millions of keys can appear small enough.
    """
    return rows.hint("merge") if rows.count() > MAX_BROADCAST_ROWS else rows


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    renames = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in renames.items()
    ]
    return left.join(right.withColumnsRenamed(renames), condition, how).drop(
        *renames.values()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    hot: Sequence[int] | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` of any size with one row per key, salting the hot keys.

    Rows with a hot key are salted by their ``spread_by`` column, and the matching lookup row is
    replicated for each salt; other keys join as usual. The result matches a plain inner, left, semi
    or anti join. Detecting hot keys takes an extra scan of ``rows``, so if that is expensive, pass
    ``hot`` from precomputed counts or from a cheaper DataFrame with the same keys.
    """
    keys = list(keys)
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if hot:
        num_salts = hot_key_split_count(rows)
        schema = rows.schema.toNullable()
        is_hot_key = is_hot([col(key).cast(schema[key].dataType) for key in keys], hot)
        # The input partition ID spreads even exact duplicates and is stable across task retries.
        salt = pmod(xxhash64(spark_partition_id(), spread_by), lit(num_salts)).cast(
            "int"
        )
        lookup_salts = sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0))
        rows = rows.withColumn(_SALT, when(is_hot_key, salt).otherwise(0))
        lookup = lookup.withColumn(_SALT, explode(lookup_salts))
        keys.append(_SALT)
    joined = (
        join_null_safe(rows, lookup, keys, how)
        if null_safe
        else rows.join(lookup, keys, how)
    )
    return joined.drop(_SALT)
