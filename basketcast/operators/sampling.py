"""Deterministic random sampling and permutation.

Randomness comes from a seeded hash of each row's key instead of ``rand``, so results do not depend on row
order, partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    first,
    lead,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from basketcast.runtime import DEFAULT_SEED, compute_task_count

SAMPLING_HASH_BITS = 63
BUCKET_BITS = 12
RANKED_ROWS = 20_000
RING_ROWS = 2_000
RING_ROWS_PER_TASK = 500_000


def sampling_hash(keys: Sequence[str], salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed, non-negative hash per key. Different salts give independent hashes."""
    return shiftrightunsigned(
        xxhash64(lit(f"{salt}:{seed}"), *keys), 64 - SAMPLING_HASH_BITS
    )


def coin(keys: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
    """Return 0 or 1 for each key with equal probability."""
    return (sampling_hash(keys, "coin", seed) % 2).cast("int")


def draw_exactly(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer.

    Selects the rows with the lowest hashes without a global sort. A histogram of hash prefixes locates the
    bucket containing the cutoff; lower buckets are selected by a filter and only the cutoff bucket is sorted.
    Each pass narrows the search 4096-fold, so three passes are enough for a quadrillion rows.
    """
    if size < 0:
        raise ValueError(f"cannot draw {size} rows")
    row_hash = sampling_hash(keys, "draw", seed)
    lower_bound = 0
    shift_bits = SAMPLING_HASH_BITS
    n_remaining = size
    candidates = df
    while n_remaining > RANKED_ROWS and shift_bits > 0:
        shift_bits = max(shift_bits - BUCKET_BITS, 0)
        for bucket, count in sorted(
            candidates.groupBy(shiftright(row_hash, shift_bits)).count().collect()
        ):
            if count >= n_remaining:
                lower_bound = bucket << shift_bits
                break
            n_remaining -= count
        else:
            return df
        candidates = df.where(
            shiftright(row_hash, shift_bits) == lower_bound >> shift_bits
        )
    cutoff_sample = candidates.orderBy(row_hash, *keys).limit(n_remaining)
    return (
        df.where(row_hash < lower_bound).unionByName(cutoff_sample)
        if lower_bound
        else cutoff_sample
    )


def compute_sample_size(n_rows: int, fraction: float) -> int:
    """Return ``floor(n_rows * fraction)``, using exact arithmetic to avoid floating-point error."""
    return math.floor(n_rows * Fraction(str(fraction)))


def with_permuted_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    n_rows: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``donor`` struct with another row's ``columns``, using a single random permutation of all rows.

    Rows are hashed into buckets, ordered randomly and cyclically shifted by one within each bucket. This takes
    one shuffle, and every row is a donor exactly once, with equal probability for any other row.
    ``keys`` must be unique.
    """
    n_buckets = n_rows // RING_ROWS + 1
    n_partitions = compute_task_count(df.sparkSession, n_rows, RING_ROWS_PER_TASK)
    bucketed_df = df.withColumn(
        "_ring", sampling_hash(keys, "ring", seed) % n_buckets
    ).repartition(n_partitions, "_ring")
    # Build the struct after repartitioning to avoid shuffling every column twice.
    bucketed_df = bucketed_df.withColumn("donor", struct(*columns))
    bucket_window = Window.partitionBy("_ring").orderBy(
        sampling_hash(keys, "seat", seed), *keys
    )
    shifted_values = coalesce(
        lead("donor").over(bucket_window), first("donor").over(bucket_window)
    )
    return bucketed_df.withColumn("donor", shifted_values).drop("_ring")
