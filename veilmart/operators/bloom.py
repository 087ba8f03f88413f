"""A blocked Bloom filter stored as a DataFrame, so it can scale beyond a single machine.

All bits for a key fall in one 64-bit word, so building the filter is an aggregation and probing it
is an equi-join. The parameters below give a false positive rate of about 0.7%.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

BITS_PER_KEY = 14
BITS_SET_PER_KEY = 5


def required_word_count(keys: int) -> int:
    """Return the number of 64-bit words needed for the given number of keys."""
    return keys * BITS_PER_KEY // 64 + 1


def build_filter(df: DataFrame, key: str, num_words: int) -> DataFrame:
    """Build a Bloom filter with one (``word``, ``bits``) row per non-zero word."""
    by_word = df.groupBy(_word_index(key, num_words).alias("word"))
    return by_word.agg(bit_or(_bit_mask(key)).alias("bits"))


def probe_filter(
    df: DataFrame, key: str, bloom: DataFrame, num_words: int, output_col: str
) -> DataFrame:
    """Add ``output_col``: true if the key may be in the filter, false if definitely absent."""
    mask = _bit_mask(key)
    might_contain = coalesce("bits", lit(0)).bitwiseAND(mask) == mask
    joined = df.withColumn("word", _word_index(key, num_words)).join(
        bloom, "word", "left"
    )
    return joined.select(*df.columns, might_contain.alias(output_col))


def _word_index(key: str, num_words: int) -> Column:
    return pmod(xxhash64(key), lit(num_words))


def _bit_mask(key: str) -> Column:
    digest = xxhash64(key, lit(1))
    mask = lit(0).cast("long")
    for index in range(BITS_SET_PER_KEY):
        bit_index = shiftright(digest, 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    return mask
