"""Pre-filter rows with a Bloom filter, so that only possible join matches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter is capped at this many 64-bit words regardless of key count, so it can be broadcast.
_WORDS = 1 << 19

# Each key sets four bits in one word. High hash bits select the bits; low ones select the word.
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52, 58)
)


def sieve(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches for `keys_df` and non-matches.

    Uses a Bloom filter. The first result contains every match under null-safe equality, but still
    needs an exact join: the false positive rate grows once there are millions of keys.
    The key columns must have the same types in both DataFrames.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod("_hash", F.lit(_WORDS))
    mask = F.expr(_BLOOM_MASK_SQL)
    bloom_filter = (
        keys_df.select(key_hash.alias("_hash"))
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    hashed = df.withColumn("_hash", key_hash)
    probed = hashed.join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
    temp_cols = "_hash", "_word", "_bits"
    return probed.where(might_match).drop(*temp_cols), probed.where(~might_match).drop(
        *temp_cols
    )
