"""Bloom filter detection of candidate duplicates, without shuffling the many unique rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from footfall.sources.scratch import materialize

# Maximum 64-bit words in the broadcast Bloom filter, and the bits set per duplicate key in its word.
FILTER_WORDS = 2**20
BITS_PER_KEY = 4


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those with a guaranteed unique key and candidate duplicates.

    Only key hashes are shuffled. Duplicate hashes populate a Bloom filter of bounded size. Rows with
    duplicate keys are always candidates; hash collisions or a saturated filter only add false
    positives. `rows` is read three times and must be deterministic.
    """
    hashed_df = rows.withColumn("_hash", xxhash64(*keys))
    word_index = pmod("_hash", lit(FILTER_WORDS)).alias("_word")
    mask = _bloom_mask(col("_hash"))
    duplicate_hashes_df = hashed_df.groupBy("_hash").count().filter(col("count") > 1)
    bloom_df = materialize(
        duplicate_hashes_df.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    )

    joined_df = hashed_df.select("*", word_index).join(
        broadcast(bloom_df), "_word", "left"
    )
    is_candidate = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    unique_df = joined_df.filter(~is_candidate)
    candidates_df = joined_df.filter(is_candidate)
    return unique_df.select(rows.columns), candidates_df.select(rows.columns)


def _bloom_mask(key_hash: Column) -> Column:
    """Build the Bloom filter bitmask from the hash's high bits, as the low bits select the word."""
    positions = (
        shiftright(key_hash, 58 - 6 * n).bitwiseAND(63) for n in range(BITS_PER_KEY)
    )
    one = lit(1).cast("long")
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
