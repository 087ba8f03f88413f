"""Hot key detection, so that operators can split skewed keys across tasks.

At most ``MAX_PIECES`` hot keys are tracked, identified by their hashes. They only affect
partitioning: every row is still processed, and results never depend on which keys are hot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, spark_partition_id, xxhash64

# A key with fewer rows than this cannot cause a straggler task, whatever its share of the data.
MIN_HOT_ROWS = 20_000
# Upper bound on both the number of hot keys and the number of splits per key.
MAX_PIECES = 10_000

PROBED_SHARE = 0.01
_TASK_GROUPS = 1_000


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_key_split_count(rows: DataFrame) -> int:
    """Return the number of splits per hot key, large enough to hash evenly across partitions."""
    return min(4 * shuffle_partitions(rows), MAX_PIECES)


def may_have_hot_keys(rows: int) -> bool:
    """Return whether the row count is large enough for a hot key to exist."""
    return rows >= MIN_HOT_ROWS


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Sample ``rows`` and return hashes of keys that would fill much of a shuffle partition."""
    num_splits = hot_key_split_count(rows)
    sample = rows.sample(PROBED_SHARE, seed=0).select(xxhash64(*keys).alias("key"))
    counts = dict(
        sample.rollup("key").count().orderBy(desc("count")).take(num_splits + 1)
    )
    threshold = max(counts.pop(None, 0) / num_splits, MIN_HOT_ROWS * PROBED_SHARE)
    return sorted(key for key, count in counts.items() if count >= threshold)


def hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], size: str
) -> list[int]:
    """Return hot key hashes from precomputed ``counts`` with one row per key."""
    candidates = counts.filter(col(size) >= MIN_HOT_ROWS).select(xxhash64(*keys), size)
    return sorted(
        key
        for key, _ in candidates.orderBy(desc(size)).take(hot_key_split_count(counts))
    )


def is_hot(keys: Sequence[str | Column], hot: Sequence[int]) -> Column:
    """Return a predicate that is true when the row's key hash is in ``hot``."""
    return xxhash64(*keys).isin(list(hot))


def task_group() -> Column:
    """Return a grouping key for merging per-task sketches in two stages rather than in one task."""
    return (spark_partition_id() % _TASK_GROUPS).alias("task_group")
