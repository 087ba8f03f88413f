"""Global prefix maxima and sums, without a single-partition sort of the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    shiftrightunsigned,
    spark_partition_id,
)

from veilmart.operators.skew import MAX_PIECES, shuffle_partitions
from veilmart.storage import materialize

# Bits of the 64-bit position covered by each level. Caps window partitions at 2**18 rows.
_LEVEL_BITS = (12, 18, 18, 16)


def with_prefix_max(
    df: DataFrame, position_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the maximum ``value_col`` over all lower positions, or null if none.

    Positions must be distinct 64-bit integers. The running maximum is computed within blocks of
    adjacent positions, then recursively over the block maxima. The input is scanned twice.
    """
    # Flip the sign bit so the leading bits form a block ID that preserves the signed order.
    positioned = df.withColumn("_place", col(position_col).bitwiseXOR(-(2**63)))
    return _scan(positioned, value_col, output_col, _LEVEL_BITS).drop("_place")


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the sum of ``value_col`` over all preceding rows by ``order_by``.

    ``order_by`` must be unique per row. Rows are split into at most ``MAX_PIECES`` evenly sized
    range partitions, whose totals give each partition's offset. The input is scanned twice.
    """
    partitioned = df.repartitionByRange(
        min(shuffle_partitions(df), MAX_PIECES), *order_by
    )
    # Spark resamples range boundaries on every action, so materialize to keep them stable.
    partitioned = materialize(
        partitioned.withColumn("_range", spark_partition_id()), "ranges"
    )
    totals = partitioned.groupBy("_range").agg(F.sum(value_col).alias("_total"))
    offset = F.sum("_total").over(Window.orderBy("_range")) - col("_total")
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy(*order_by)
    ) - col(value_col)
    joined = partitioned.join(
        broadcast(totals.select("_range", offset.alias(output_col))), "_range"
    )
    return joined.withColumn(output_col, col(output_col) + local_sum).drop("_range")


def _scan(
    df: DataFrame, value_col: str, output_col: str, level_bits: Sequence[int]
) -> DataFrame:
    df = df.withColumn("_block", shiftrightunsigned("_place", level_bits[0]))
    block_window = Window.partitionBy("_block").orderBy("_place")
    prefix_max = F.max(value_col).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    if len(level_bits) > 1:
        blocks = df.groupBy(col("_block").alias("_place")).agg(
            F.max(value_col).alias(value_col)
        )
        block_prefixes = _scan(
            materialize(blocks, "maxima"), value_col, output_col, level_bits[1:]
        )
        df = df.join(
            block_prefixes.select(col("_place").alias("_block"), output_col), "_block"
        )
        prefix_max = greatest(output_col, prefix_max)
    return df.withColumn(output_col, prefix_max).drop("_block")
