"""First-come, first-served claim resolution using set-based operations."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from veilmart.operators import skew
from veilmart.operators.joins import salted_join
from veilmart.operators.reshape import union_by_name
from veilmart.storage import materialize


def resolve_claims_in_order(
    claims: DataFrame,
    claimant: str,
    item: str,
    time_col: str,
    unavailable_items: DataFrame,
) -> DataFrame:
    """Return the claimants that acquire all their items, in (``time_col``, ``claimant``) order.

    ``claims`` must be materialized and unique on (claimant, item). ``unavailable_items`` holds the
    items that are already allocated. Allocation is all-or-nothing, so a rejected claimant does not
    block later ones.

    Each iteration accepts all claimants that rank first for every one of their items, and removes
    all claimants competing for those items. The iteration count equals the number of accepted
    claimants in the longest ordered chain of overlapping claims.
    """
    hot_items = skew.find_hot_keys(claims, [item])
    hot_claimants = skew.find_hot_keys(claims, [claimant])
    join_on_claimant = partial(
        salted_join, keys=[claimant], spread_by=item, hot=hot_claimants
    )

    def drop_claimants_of(items: DataFrame) -> DataFrame:
        matched = salted_join(
            claims, items, [item], "left_semi", spread_by=claimant, hot=hot_items
        )
        excluded_claimants = matched.select(claimant).distinct()
        remaining = join_on_claimant(claims, excluded_claimants, how="left_anti")
        return materialize(remaining, "claims")

    accepted = [claims.select(claimant).limit(0)]
    claims = drop_claimants_of(unavailable_items)
    while not claims.isEmpty():
        earliest = claims.groupBy(item).agg(
            F.min(struct(time_col, claimant))[claimant].alias(claimant)
        )
        deltas = union_by_name(
            [claims.withColumn("open", lit(1)), earliest.withColumn("open", lit(-1))]
        )
        pending = deltas.groupBy(claimant).agg(F.sum("open").alias("open"))
        accepted.append(
            materialize(pending.filter(col("open") == 0).select(claimant), "served")
        )
        granted_claims = join_on_claimant(claims, accepted[-1], how="left_semi")
        claims = drop_claimants_of(granted_claims.select(item))
    return union_by_name(accepted)
