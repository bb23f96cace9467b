"""Word shingling and HyperMinHash sketches (Yu and Weber, IEEE TKDE 2020).

The first 8 bits of a shingle's hash select a bucket. For the minimum hash in each bucket, a 16-bit
register stores the position of the leading 1 in the remaining bits and the 10 bits after it. This
takes a quarter of the space of a MinHash at the cost of random register collisions, which the
Jaccard estimate corrects for.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

from claimlake.llm.batches import splitmix64

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10

# Tolerances for a pair exactly at the threshold: the probability that it shares no LSH band, and
# how many standard errors too low its estimate may be. Both risks drop sharply as similarity rises.
MAX_FALSE_NEGATIVE_RATE = 1e-5
STANDARD_ERRORS = 5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RANDOM = splitmix64(np.arange(BUCKETS**2, dtype=np.uint64)).reshape(BUCKETS, BUCKETS)
_REGISTER_FACTORS = _RANDOM[0] | np.uint64(1)
# For each bucket (a column), a fixed random ranking of the donor buckets used to fill it if empty.
_DENSIFICATION_RANKS = _RANDOM.argsort(axis=0).astype(np.uint8)
_OCTAVES = 0.5 ** np.arange(1, 25)


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all `width`-word shingles, lowercasing A-Z.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    count = len(words) - width + 1
    shingles = hashes[:count]
    for offset in range(1, width):
        shingles = shingles * _HASH_MULTIPLIER + hashes[offset : offset + count]
    shingles.sort()
    duplicate_indices = np.flatnonzero(shingles[1:] == shingles[:-1])
    return (
        np.delete(shingles, duplicate_indices) if len(duplicate_indices) else shingles
    )


def build_sketches(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Build a row of registers for each of one or more shingle sets; 0 marks an empty bucket."""
    hashes = np.concatenate(shingle_sets)
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    register_indices = set_indices * BUCKETS + (hashes >> 64 - BUCKET_BITS).astype(
        np.int64
    )
    min_indices = np.flatnonzero(np.diff(register_indices, prepend=-1))
    # Keep the 53 bits that fit in a double, as a fraction of the bucket's hash range.
    fractions, exponents = np.frexp(
        (hashes[min_indices] << BUCKET_BITS >> 11 | 1) / 2.0**53
    )
    mantissas = ((2 * fractions - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros(len(shingle_sets) * BUCKETS, np.uint16)
    registers[register_indices[min_indices]] = (
        1 - exponents
    ) << MANTISSA_BITS | mantissas
    return registers.reshape(len(shingle_sets), BUCKETS)


def choose_band_width(threshold: float) -> int:
    """Return the most registers per band that meet `MAX_FALSE_NEGATIVE_RATE` at the threshold."""
    widths = range(1, BUCKETS + 1)
    valid_widths = (
        w
        for w in widths
        if (1 - threshold**w) ** (BUCKETS // w) <= MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute an LSH key for each band of `width` registers in each sketch.

    Short texts would collide on their empty buckets, so sketches are densified first: each empty
    bucket copies the register of a non-empty one (Shrivastava, ICML 2017).
    """
    dense = registers.astype(np.uint64) | np.arange(BUCKETS, dtype=np.uint64) << 16
    is_occupied = registers != 0
    for row in np.flatnonzero(is_occupied.any(axis=1) & ~is_occupied.all(axis=1)):
        occupied = is_occupied[row]
        donor_indices = _DENSIFICATION_RANKS[occupied][:, ~occupied].argmin(axis=0)
        dense[row, ~occupied] = dense[row, occupied][donor_indices]
    num_bands = BUCKETS // width
    terms = (splitmix64(dense) * _REGISTER_FACTORS)[:, : num_bands * width]
    return terms.reshape(len(registers), num_bands, width).sum(axis=2).view(np.int64)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate a non-empty set's Jaccard similarity to each other set from sketches and sizes."""
    occupied = sketch != 0
    match_counts = np.count_nonzero((other_sketches == sketch) & occupied, axis=1)
    union_counts = np.count_nonzero((other_sketches != 0) | occupied, axis=1)
    return (
        np.maximum(match_counts - expected_collisions(size, other_sizes), 0)
        / union_counts
    )


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum hash is approximately exponentially distributed. Two minima collide if they
    fall in the same power-of-two interval and in the same equal-width mantissa bin within it.
    """
    rate = size / BUCKETS
    other_rates = other_sizes[:, None] / BUCKETS
    tail_probs = np.exp(-(rate + other_rates) * _OCTAVES)
    densities = rate * other_rates / (rate + other_rates) * (tail_probs - tail_probs**2)
    return BUCKETS * (densities @ _OCTAVES) / 2**MANTISSA_BITS


def min_plausible_estimate(threshold: float) -> float:
    """Return the estimate below which a pair is almost certainly under the threshold."""
    standard_error = (threshold * (1 - threshold) / BUCKETS) ** 0.5
    return threshold - STANDARD_ERRORS * standard_error - 1 / BUCKETS
