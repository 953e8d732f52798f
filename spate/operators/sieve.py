"""Bloom filtering to avoid shuffling rows that cannot match in a join."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], num_words: int = 2**20
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose keys may be in ``lookup_df`` and rows whose keys are not.

    Each lookup key sets three bits in one of at most ``num_words`` 64-bit words, and only this Bloom filter is
    broadcast. A fuller filter puts more false positives in the first result, but the second never has false negatives.
    """
    key_hash = xxhash64(*keys)
    word_index = shiftrightunsigned(key_hash, 18) % num_words
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    mask = reduce(
        lambda left, right: left.bitwiseOR(right), map(_bit_mask, bit_positions)
    )
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined_df = df.withColumns({"_word": word_index, "_mask": mask}).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = col("_bits").bitwiseAND(col("_mask")).eqNullSafe(col("_mask"))
    return joined_df.filter(might_match).select(*df.columns), joined_df.filter(
        ~might_match
    ).select(*df.columns)


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)
