"""Copy-on-write upserts and deletes that rewrite only the affected files of a large table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, signum

from veilmart.storage.table import Table

# The maximum number of key ranges in a scan filter.
MAX_RANGES = 16

_FILE_COLUMN = "_file"
_STEPS_PER_DOUBLING = 16


def filter_by_keys(
    df: DataFrame, keys: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key appears in ``keys``, which is evaluated twice.

    The scan is pruned to the ranges that ``keys`` covers in the first key column, which must be an
    integer. An old id among new ones therefore adds one range instead of forcing a full table scan.
    """
    candidates = df.filter(_build_range_filter(keys, key_cols[0]))
    return candidates.join(keys.select(*key_cols), list(key_cols), "left_semi")


def locate_keys(table: Table, keys: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the key and file name of each row matching ``keys``, valid until the next table write.

    Pass the result as the keys of a replace or delete to avoid scanning the table for them again.
    """
    return filter_by_keys(
        _read_with_file_name(table).select(*key_cols, _FILE_COLUMN), keys, key_cols
    )


def put(table: Table, updates: DataFrame) -> None:
    """Idempotently upsert ``updates``, which must be materialized and have one row per key."""
    if not updates.isEmpty():
        replace_matching(table, updates, table.key, updates)


def replace_matching(
    table: Table,
    keys: DataFrame,
    key_cols: Sequence[str],
    updates: DataFrame,
    then_by: Sequence[str] = (),
) -> None:
    """Replace all rows matching ``keys`` with ``updates``, writing files sorted by key."""
    affected_files, unmatched = _plan_file_rewrite(table, keys, key_cols)
    merged = unmatched.unionByName(updates.select(unmatched.columns))
    table.swap(
        affected_files,
        merged.repartitionByRange(*key_cols, *then_by).sortWithinPartitions(
            *key_cols, *then_by
        ),
    )


def delete_matching(table: Table, keys: DataFrame, key_cols: Sequence[str]) -> None:
    """Delete all rows matching ``keys``."""
    affected_files, unmatched = _plan_file_rewrite(table, keys, key_cols)
    if affected_files:
        table.swap(affected_files, unmatched)


def delete_where(table: Table, condition: Column) -> None:
    """Delete the rows for which ``condition`` is true."""
    if affected_files := _collect_file_names(
        _read_with_file_name(table).filter(condition)
    ):
        table.swap(
            affected_files,
            table.read(affected_files).filter(~condition.eqNullSafe(True)),
        )


def _plan_file_rewrite(
    table: Table, keys: DataFrame, key_cols: Sequence[str]
) -> tuple[list[str], DataFrame]:
    """Return the files that contain any of the ``keys``, and the unmatched rows in those files."""
    affected_files = _collect_file_names(
        keys if _FILE_COLUMN in keys.columns else locate_keys(table, keys, key_cols)
    )
    return affected_files, table.read(affected_files).join(
        keys.select(*key_cols), list(key_cols), "left_anti"
    )


def _read_with_file_name(table: Table) -> DataFrame:
    return table.read().withColumn(_FILE_COLUMN, col("_metadata.file_name"))


def _collect_file_names(df: DataFrame) -> list[str]:
    return [name for (name,) in df.select(_FILE_COLUMN).distinct().collect()]


def _build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a range predicate that covers the non-null values of ``column``.

    Values are grouped into about 2,000 log-scale buckets, and ranges are split at the widest gaps.
    """
    value = col(column).cast("double")
    bucket = signum(value) * floor(log2(F.abs(value) + 1) * _STEPS_PER_DOUBLING)
    bucket_stats = (
        df.filter(value.isNotNull()).groupBy(bucket).agg(F.min(column), F.max(column))
    )
    bounds = sorted((low, high) for _, low, high in bucket_stats.collect())
    if not bounds:
        return lit(False)
    widest_gaps = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    split_points = [0, *sorted(widest_gaps[: MAX_RANGES - 1]), len(bounds)]
    predicate = lit(False)
    for start, stop in zip(split_points, split_points[1:]):
        predicate |= col(column).between(bounds[start][0], bounds[stop - 1][1])
    return predicate
