"""Top-N selection by count, without a single-partition sort of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    dense_rank,
    desc,
    isnotnull,
    posexplode,
    sort_array,
    struct,
    transform,
)

from veilmart.operators.joins import join_null_safe


def filter_top_ranks(
    df: DataFrame, count_col: str, max_rank: int, group: Sequence[str] = ()
) -> DataFrame:
    """Add a dense ``rank`` per group by descending ``count_col``, keeping ranks up to ``max_rank``.

    Only distinct counts are ranked. Counts that sum to n have fewer than sqrt(2n) distinct
    values, so that step stays small regardless of ties. Rows with a null count are excluded.
    """
    distinct_counts = df.select(*group, count_col).distinct()
    if group:
        rank = dense_rank().over(Window.partitionBy(*group).orderBy(desc(count_col)))
        ranked = distinct_counts.withColumn("rank", rank.cast("long"))
        top_ranks = ranked.filter((col("rank") <= max_rank) & isnotnull(count_col))
        return join_null_safe(df, top_ranks, [*group, count_col])
    # The collected list and the broadcast hold at most ``max_rank`` values.
    top_counts = distinct_counts.orderBy(desc(count_col)).limit(max_rank)
    top_ranks = top_counts.agg(
        sort_array(collect_list(count_col), asc=False).alias("counts")
    )
    top_ranks = top_ranks.select(posexplode("counts").alias("place", count_col))
    top_ranks = top_ranks.select(
        count_col, (col("place") + 1).cast("long").alias("rank")
    )
    return df.join(broadcast(top_ranks), count_col).select(*df.columns, "rank")


def collect_top_n(
    df: DataFrame,
    label_col: str,
    count_col: str,
    length: int,
    group: Sequence[str] = (),
) -> DataFrame:
    """Collect each group's top ``length`` (label, count) pairs into the array column ``top``.

    Pairs are sorted by descending count, then by label with nulls last. Each task emits only its
    local top ``length`` rows per group.
    """
    order_by = [desc(count_col), asc_nulls_last(label_col)]
    if group:
        row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
        top_rows = df.withColumn("place", row_number).filter(col("place") <= length)
    else:
        top_rows = df.orderBy(*order_by).limit(length)
    sort_key = struct(-col(count_col), col(label_col).isNull(), label_col, count_col)

    def to_pair(entry: Column) -> Column:
        return struct(
            entry[label_col].alias(label_col), entry[count_col].alias(count_col)
        )

    top_pairs = transform(sort_array(collect_list(sort_key)), to_pair)
    return top_rows.groupBy(*group).agg(top_pairs.alias("top"))
