"""A packed counting quotient filter (Pandey et al., SIGMOD 2017).

Each fingerprint is split into an implicit quotient and a stored remainder. Remainders are stored in
sorted runs, one per occupied quotient; the n-th set bit of `occupieds` corresponds to the n-th set
bit of `run_ends`. Every fingerprint can be recovered, so filters of any size merge losslessly.
Filters are built in bulk and immutable, so they need no empty slots.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class QuotientFilter(NamedTuple):
    """A multiset of unsigned fingerprints. Only the slots marked in `counted` have a counter."""

    quotient_bits: int
    remainder_bits: int
    occupieds: bytes
    run_ends: bytes
    remainders: bytes
    counted: bytes
    counters: bytes


FILTER_SCHEMA = (
    "quotient_bits int, remainder_bits int, occupieds binary, run_ends binary, remainders binary,"
    " counted binary, counters binary"
)


def build(fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> QuotientFilter:
    """Build a filter from sorted, distinct `bits`-bit fingerprints, sized for one quotient each."""
    quotient_bits = min(max(len(fingerprints).bit_length(), 1), bits - 1)
    remainder_bits = bits - quotient_bits
    quotients = (fingerprints >> remainder_bits).astype(np.int64)
    remainders = (fingerprints & ((1 << remainder_bits) - 1)).astype("<u8")
    occupieds = np.zeros(1 << quotient_bits, bool)
    occupieds[quotients] = True
    return QuotientFilter(
        quotient_bits,
        remainder_bits,
        occupieds=np.packbits(occupieds).tobytes(),
        run_ends=np.packbits(np.diff(quotients, append=-1) != 0).tobytes(),
        remainders=remainders.view(np.uint8)
        .reshape(-1, 8)[:, : _byte_width(remainder_bits)]
        .tobytes(),
        counted=np.packbits(counts > 1).tobytes(),
        counters=counts[counts > 1].astype("<i8").tobytes(),
    )


def entries(stored: QuotientFilter) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints in ascending order and their counts."""
    run_lengths = np.diff(_get_set_bit_positions(stored.run_ends), prepend=-1)
    quotients = np.repeat(_get_set_bit_positions(stored.occupieds), run_lengths).astype(
        np.uint64
    )
    width = _byte_width(stored.remainder_bits)
    slots = np.zeros((len(quotients), 8), np.uint8)
    slots[:, :width] = np.frombuffer(stored.remainders, np.uint8).reshape(-1, width)
    counts = np.ones(len(quotients), np.int64)
    counts[_get_set_bit_positions(stored.counted)] = np.frombuffer(
        stored.counters, "<i8"
    )
    return quotients << stored.remainder_bits | slots.view("<u8").ravel(), counts


def merge(filters: Iterable[QuotientFilter], bits: int) -> QuotientFilter:
    """Merge one or more filters, summing the counts of matching fingerprints."""
    fingerprints, counts = map(np.concatenate, zip(*map(entries, filters)))
    # The stable sort detects each filter's presorted run, so it only has to merge them.
    order = np.argsort(fingerprints, kind="stable")
    fingerprints = fingerprints[order]
    counts = counts[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = fingerprints[1:] != fingerprints[:-1]
    return build(
        fingerprints[is_first], np.add.reduceat(counts, np.flatnonzero(is_first)), bits
    )


def _byte_width(bits: int) -> int:
    return -(-bits // 8)


def _get_set_bit_positions(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
