"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2020).

The top bits of a hash select one of 256 buckets. Each bucket's register stores its minimum hash in floating-point
form: six bits for the leading zero count and a ten-bit mantissa taken after the first set bit. Empty buckets store 0.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from basketcast.llm.ragged import RaggedArray
from basketcast.llm.words import GOLDEN_RATIO_64, mix64

BUCKET_BITS = 8
N_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# The matching bands of a document pair are stored in a single 64-bit mask.
MAX_BANDS = 64

_DOUBLE_BITS = 53
_OCTAVE_TOPS = 0.5 ** np.arange(32)
# Row i gives the donor bucket that each empty bucket probes on its i-th densification attempt.
_DONOR_BUCKETS = np.argsort(
    mix64(np.arange(N_BUCKETS**2, dtype=np.uint64) + GOLDEN_RATIO_64).reshape(
        N_BUCKETS, -1
    ),
    axis=0,
)


def compute_registers(hash_sets: RaggedArray) -> np.ndarray:
    """Compute one row of 16-bit registers for each sorted set of hashes."""
    slots = hash_sets.owners * N_BUCKETS + (
        hash_sets.values >> np.uint64(64 - BUCKET_BITS)
    ).view(np.int64)
    min_indices = np.flatnonzero(np.diff(slots, prepend=-1))
    hash_suffix = hash_sets.values[min_indices] << np.uint64(BUCKET_BITS) >> np.uint64(
        64 - _DOUBLE_BITS
    ) | np.uint64(1)
    fraction, n_bits = np.frexp(hash_suffix.astype(np.float64))
    leading_zeros = _DOUBLE_BITS - n_bits
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(len(hash_sets) * N_BUCKETS, np.uint16)
    registers[slots[min_indices]] = (leading_zeros + 1) << MANTISSA_BITS | mantissa
    return registers.reshape(len(hash_sets), N_BUCKETS)


def densify_registers(registers: np.ndarray) -> np.ndarray:
    """Tag registers with their bucket index and fill each empty bucket from its first non-empty donor.

    Two sets then match in a bucket with probability equal to their similarity, regardless of size (Shrivastava,
    "Optimal densification for fast and accurate minwise hashing", 2017). Empty sets are not densified.
    """
    tagged = (registers | np.arange(N_BUCKETS, dtype=np.uint32) << 16).ravel()
    is_filled = registers > 0
    empty_slots = np.flatnonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    dense = tagged.copy()
    for donors in _DONOR_BUCKETS:
        if not len(empty_slots):
            break
        buckets = empty_slots & (N_BUCKETS - 1)
        donor_slots = empty_slots - buckets + donors[buckets]
        dense[empty_slots] = tagged[donor_slots]
        empty_slots = empty_slots[~is_filled.ravel()[donor_slots]]
    return dense.reshape(registers.shape)


@dataclass(frozen=True)
class LshBanding:
    """LSH banding: two sets are a candidate pair if all ``n_rows`` registers match in any of ``n_bands`` bands."""

    n_bands: int
    n_rows: int

    @classmethod
    def for_threshold(cls, threshold: float, max_miss_rate: float = 2e-6) -> LshBanding:
        """Return the most selective banding whose false negative rate at the threshold is at most ``max_miss_rate``."""
        for n_rows in range(N_BUCKETS, 0, -1):
            banding = cls(min(N_BUCKETS // n_rows, MAX_BANDS), n_rows)
            if (1 - threshold**n_rows) ** banding.n_bands <= max_miss_rate:
                return banding
        raise ValueError(
            f"a similarity of {threshold} is too low to be found with {N_BUCKETS} registers"
        )

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Compute one hash key per set and band."""
        bands = densify_registers(registers)[:, : self.n_bands * self.n_rows].reshape(
            -1, self.n_rows, self.n_bands
        )
        keys = np.arange(self.n_bands, dtype=np.uint64)
        for row in range(self.n_rows):
            keys = mix64(keys * GOLDEN_RATIO_64 + bands[:, row])
        return keys


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions caused by rounding for disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed. Within an octave (a power-of-two interval),
    the collision probability is the rounding step width times the integral of the product of the two densities.
    """
    rate = size / N_BUCKETS
    other_rates = other_sizes[:, None] / N_BUCKETS
    joint_survival = np.exp(-(rate + other_rates) * _OCTAVE_TOPS / 2)
    integral = (
        rate * other_rates / (rate + other_rates) * (joint_survival - joint_survival**2)
    )
    return N_BUCKETS * integral @ (_OCTAVE_TOPS / (2 << MANTISSA_BITS))


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return collision-corrected Jaccard estimates of one set against others, and the bucket count used for each."""
    n_equal = np.count_nonzero((other_registers == registers) & (registers > 0), axis=1)
    n_used = np.count_nonzero(other_registers | registers, axis=1)
    return (n_equal - expected_collisions(size, other_sizes)) / n_used, n_used


def estimate_lower_bound(
    threshold: float, n_used: np.ndarray, z_score: float = 5.0
) -> np.ndarray:
    """Return a lower confidence bound on the estimate for a pair at the threshold (default miss rate: about 1e-6)."""
    return (
        threshold
        - z_score * math.sqrt(threshold * (1 - threshold)) / np.sqrt(n_used)
        - 1 / n_used
    )
