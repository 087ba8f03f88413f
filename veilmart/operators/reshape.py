"""Reshape DataFrames between wide and long formats without joins."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    first,
    inline,
    lit,
    struct,
    when,
)


def explode_rows(rows: Sequence[Mapping[str, object]]) -> Column:
    """Explode each input row into ``rows``, given as mappings of column name to value.

    Applied to a global aggregate, this yields a fixed set of rows even when the input is empty.
    """
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return inline(array(*structs))


def unpivot_fields(fields: Mapping[str, Column] | Mapping[int, Column]) -> Column:
    """Return a generator column that emits one (``field``, ``value``) row per expression."""
    return explode_rows(
        [{"field": name, "value": value} for name, value in fields.items()]
    )


def value_counts(
    df: DataFrame, fields: Sequence[str], scope: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Count the ``records`` for each ``field`` and ``value`` in a single pass.

    The counts and ``extra_aggs`` are also grouped by the ``scope`` columns.
    """
    unpivoted = df.select(
        "*", unpivot_fields({name: col(name).cast("string") for name in fields})
    )
    return unpivoted.groupBy(*scope, "field", "value").agg(
        count("*").alias("records"), *extra_aggs
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order."""
    return array_compact(
        array(*[when(cond, label) for label, cond in conditions.items()])
    )


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none match."""
    return coalesce(*[when(cond, label) for label, cond in conditions.items()])


def combine_on_keys(dfs: Sequence[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Combine the columns of DataFrames with at most one row per key; missing values are null.

    Without keys, the result always has exactly one row.
    """
    unioned = union_by_name(dfs)
    value_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *[first(name, True).alias(name) for name in value_cols]
    )
