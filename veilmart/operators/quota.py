"""Take the first so many of every group, however large a group is."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from veilmart.operators.joins import join_null_safe
from veilmart.storage import materialize


def fill_quota(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    block: Column,
    size: Column,
    set_quota: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Walk each group in ``order`` and take from every row until the group's quota is met.

    A window over the whole group would put it into one task. Instead ``block``, which must never
    fall along ``order``, cuts it up: the blocks' totals say how much room each block has, and rows
    are only compared within their block.

    ``set_quota`` gets a frame with the ``group`` columns and ``group_size``, the sum of ``size``,
    and adds the column ``quota``. The result has the rows from which anything is taken, with
    ``group_size``, ``quota``, the size ``ahead`` of them in their group, and ``taken``.
    """
    rows = rows.withColumns({"_block": block, "_size": size})
    in_group = Window.partitionBy(*group)
    blocks = rows.groupBy(*group, "_block").agg(F.sum("_size").alias("_size"))
    blocks = blocks.withColumns(
        {
            "group_size": F.sum("_size").over(in_group),
            "_before": _sum_before(in_group.orderBy("_block")),
        }
    )
    open_blocks = set_quota(blocks.drop("_size")).filter(col("_before") < col("quota"))
    # With their size known, few open blocks are broadcast, and other rows never reach a shuffle.
    open_blocks = materialize(open_blocks, "blocks")

    in_block = Window.partitionBy(*group, "_block").orderBy(*order)
    return (
        join_null_safe(rows, open_blocks, [*group, "_block"])
        .withColumn("ahead", col("_before") + _sum_before(in_block))
        .withColumn("taken", least("_size", col("quota") - col("ahead")))
        .filter(col("taken") > 0)
        .drop("_block", "_size", "_before")
    )


def _sum_before(window: Window) -> Column:
    running = F.sum("_size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return running - col("_size")
