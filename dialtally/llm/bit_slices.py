"""Bit-sliced Hamming distances between 64-bit fingerprints, 64 comparisons per machine word.

Fingerprints are stored transposed: plane ``b`` of a *block* holds bit ``b`` of 64 fingerprints, one
per *lane*. Comparing a fingerprint with a block yields one word of mismatches per plane, and these
are accumulated in bit-sliced counters.
"""

from __future__ import annotations

import numpy as np

from dialtally.llm.arrays import ranges

_LANES = 64
_PLANES_BETWEEN_CHECKS = 8


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs (i, j) with ``i < j < ends[i]`` within Hamming distance ``radius``."""
    planes = _bit_planes(fingerprints)
    rows = np.flatnonzero(np.arange(len(ends)) + 1 < ends)
    first_blocks = (rows + 1) // _LANES
    block_counts = (ends[rows] - 1) // _LANES - first_blocks + 1
    rows, blocks = np.repeat(rows, block_counts), ranges(first_blocks, block_counts)
    candidate_mask = _lane_mask_from(rows + 1, blocks) & ~_lane_mask_from(
        ends[rows], blocks
    )

    # Bias the counters so that the first mismatch beyond the radius overflows them.
    counter_bits = max(radius.bit_length(), 1)
    bias = 2**counter_bits - 1 - radius
    counters = np.outer(
        [-(bias >> i & 1) for i in range(counter_bits)], np.ones_like(rows)
    )
    for start_bit in range(0, 64, _PLANES_BETWEEN_CHECKS):
        queries = fingerprints[rows]
        for bit in range(start_bit, start_bit + _PLANES_BETWEEN_CHECKS, 2):
            mismatches = (
                planes[i][blocks] ^ -(queries >> i & 1) for i in (bit, bit + 1)
            )
            candidate_mask &= ~_carry_save_add(counters, *mismatches)
        # Prune a block once all its lanes have exceeded the radius.
        active = np.flatnonzero(candidate_mask)
        rows, blocks, candidate_mask = (
            rows[active],
            blocks[active],
            candidate_mask[active],
        )
        counters = counters[:, active]
    matches, lanes = np.nonzero(_unpack_bits(candidate_mask))
    return rows[matches], blocks[matches] * _LANES + lanes


def _carry_save_add(
    counters: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Add two one-bit numbers to every lane with a carry-save adder and return the overflow."""
    partial_sum = counters[0] ^ first
    carry = counters[0] & first | partial_sum & second
    counters[0] = partial_sum ^ second
    for plane in counters[1:]:
        plane ^= carry
        carry &= ~plane
    return carry


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<i8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    return np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        "<i8"
    )


def _lane_mask_from(rows: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return a bitmask per block selecting the lanes at or after the given row."""
    lanes = rows - blocks * _LANES
    return np.where(lanes < _LANES, -1 << np.clip(lanes, 0, _LANES - 1), 0)
