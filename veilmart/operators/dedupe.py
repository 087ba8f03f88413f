"""Deduplicate by key using aggregations, so hot keys are reduced map-side before the shuffle.

For deterministic results, ``order_by`` must be unique within each key, except for exact duplicates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, with all its columns plus ``extra_aggs``."""
    return _one_per_key(min_by, df, keys, order_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, with all its columns. Nulls sort first."""
    return _one_per_key(max_by, df, keys, order_by, extra_aggs)


def _one_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    payload = struct(*[name for name in df.columns if name not in keys])
    deduped = df.groupBy(*keys).agg(
        agg_func(payload, struct(*order_by)).alias("_row"), *extra_aggs
    )
    original_cols = [name if name in keys else f"_row.{name}" for name in df.columns]
    return deduped.select(*original_cols, *deduped.columns[len(keys) + 1 :])
