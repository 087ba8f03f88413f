"""Distributed prefix sums over groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from veilmart.operators.skew import shuffle_partitions

_BLOCKS_PER_PARTITION = 4


def with_shuffled_offsets(
    df: DataFrame,
    group: str,
    draw: Column,
    ties: Sequence[str],
    size: Column,
    name: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``size`` per group, ordered by the 64-bit hash ``draw``.

    The leading hash bits partition each group into blocks of roughly equal size. Rows are sorted
    only within a block, and the block totals give each block's start offset. The result does not
    depend on the number of blocks. ``group`` must not be null, and the input is scanned twice.
    """
    block_bits = (_BLOCKS_PER_PARTITION * shuffle_partitions(df)).bit_length()
    df = df.withColumns(
        {"_draw": draw, "_block": shiftright(draw, 64 - block_bits), "_size": size}
    )
    block_totals = df.groupBy(group, "_block").agg(F.sum("_size").alias("_size"))
    block_start = _exclusive_prefix_sum(
        Window.partitionBy(group).orderBy("_block")
    ).alias("_base")
    offset_in_block = _exclusive_prefix_sum(
        Window.partitionBy(group, "_block").orderBy("_draw", *ties)
    )
    return (
        df.join(block_totals.select(group, "_block", block_start), [group, "_block"])
        .withColumn(name, col("_base") + offset_in_block)
        .drop("_draw", "_block", "_size", "_base")
    )


def _exclusive_prefix_sum(window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("_size").over(cumulative_window) - col("_size")
