"""A blocked Bloom filter on join keys, built and applied with DataFrame functions.

All bits for a key are stored in one 64-bit word (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom
filters", 2007). The filter is therefore a table of words, built with one aggregation and probed with a broadcast join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
)

from basketcast.operators.joins import key_hash
from basketcast.runtime import materialise

BITS_PER_KEY = 4
KEYS_PER_WORD = 4
MAX_WORDS = 1 << 20
# The false positive rate is under 1% for a properly sized filter, and about 1/6 for the largest at this many keys.
MAX_KEYS = 16 * MAX_WORDS


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, join_keys: Sequence[str], n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` into possible matches and definite non-matches for the ``n_keys`` keys in ``build_df``."""
    n_words = min(max(math.ceil(n_keys / KEYS_PER_WORD), 1), MAX_WORDS)
    hash_col = key_hash(build_df, join_keys)
    word_index = shiftrightunsigned(hash_col, 6 * BITS_PER_KEY) % n_words
    bit_positions = (
        (shiftrightunsigned(hash_col, 6 * i) % 64).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    bloom_df = materialise(
        build_df.groupBy(word_index.alias("_word_no")).agg(bit_or(mask).alias("_word"))
    )
    joined_df = probe_df.withColumn("_word_no", word_index).join(
        broadcast(bloom_df), "_word_no", "left"
    )
    may_match = col("_word").bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.where(may_match).drop("_word_no", "_word"), joined_df.where(
        ~may_match
    ).drop("_word_no", "_word")
