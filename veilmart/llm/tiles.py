"""Partition each group's query-member cross join into tiles to bound task size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from veilmart.operators import skew
from veilmart.operators.joins import salted_join
from veilmart.storage import materialize


def with_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    weight: Column,
    max_member_weight: int,
    max_query_weight: int,
) -> DataFrame:
    """Replicate each row once per ``tile`` it belongs to.

    ``df`` must have ``vertex``, ``is_member`` and ``is_query`` columns. Each group's members and
    queries are hash-partitioned into blocks with a total weight of up to roughly
    ``max_member_weight`` and ``max_query_weight``, respectively. A tile pairs a member block with a
    query block, so each query-member pair appears in exactly one tile. The two flags are updated to
    give the row's roles in that tile. Groups with no pair of rows to compare are dropped.
    """
    is_member = col("is_member")
    is_query = col("is_query")
    groups_df = df.groupBy(*group_cols).agg(
        count("*").alias("rows"),
        ceil(F.sum(when(is_member, weight)) / max_member_weight).alias("across"),
        ceil(F.sum(when(is_query, weight)) / max_query_weight).alias("down"),
    )
    n_member_blocks = col("across")
    n_query_blocks = col("down")
    groups_df = materialize(
        groups_df.filter(
            (n_member_blocks > 0) & (n_query_blocks > 0) & (col("rows") > 1)
        ),
        "groups",
    )
    hot_keys = skew.hot_keys_from_counts(groups_df, group_cols, "rows")

    member_block = pmod(xxhash64("vertex"), n_member_blocks)
    query_block = pmod(F.hash("vertex"), n_query_blocks)
    member_tiles = transform(
        sequence(lit(0), n_query_blocks - 1),
        lambda n: n * n_member_blocks + member_block,
    )
    query_tiles = transform(
        sequence(lit(0), n_member_blocks - 1),
        lambda n: query_block * n_member_blocks + n,
    )
    tiles = array_union(
        when(is_member, member_tiles).otherwise(array()),
        when(is_query, query_tiles).otherwise(array()),
    )
    role_flags = {
        "is_member": is_member & (col("tile") % n_member_blocks == member_block),
        "is_query": is_query & (floor(col("tile") / n_member_blocks) == query_block),
    }
    joined_df = salted_join(df, groups_df, group_cols, spread_by="vertex", hot=hot_keys)
    tiled_df = joined_df.withColumn("tile", explode(tiles)).withColumns(role_flags)
    return tiled_df.select(*df.columns, "tile")
