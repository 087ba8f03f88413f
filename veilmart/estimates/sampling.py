"""Deterministic, weighted sampling stratified by country and age bucket."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from veilmart.functions.numbers import ceil_div
from veilmart.operators.quota import fill_quota
from veilmart.operators.skew import hot_key_split_count

STRATUM_COLUMNS = ("country", "age_group")


def stratified_sample(
    staged: DataFrame, one_in_n: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly ``1 / one_in_n`` of each stratum, rounded up. ``staged`` must include ``id``.

    Selects the rows with the lowest hash of seed and id in each stratum, so the result does not
    depend on row order. ``weight`` is the number of persons each sampled row represents.
    """
    block_bits = hot_key_split_count(staged).bit_length()
    sampled = fill_quota(
        staged.withColumn("lot", xxhash64(lit(seed), "id")),
        group=STRATUM_COLUMNS,
        order=["lot", "id"],
        block=shiftright("lot", 64 - block_bits),
        size=lit(1),
        set_quota=lambda strata: strata.withColumn(
            "quota", ceil_div(col("group_size"), one_in_n)
        ),
    )
    weight = col("group_size") / col("quota")
    return sampled.select(
        "id", *STRATUM_COLUMNS, "email_provider", weight.alias("weight")
    )
