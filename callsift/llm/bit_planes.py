"""Bit-sliced Hamming search: each machine word holds the same bit of 64 fingerprints, which are compared in parallel."""

from collections.abc import Iterator

import numpy as np

from callsift.llm.batches import concat_ranges

BITS = LANES = 64
COMPARISONS_AT_ONCE = 1 << 14

_ALL_LANES = np.uint64(2**LANES - 1)
_ONE = np.uint64(1)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: bit `lane` of `planes[bit, block]` is bit `bit` of fingerprint `block * 64 + lane`."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs `i < j < ends[i]` within Hamming distance `radius`, in batches of bounded size."""
    planes = to_bit_planes(fingerprints)
    next_indices = np.arange(1, len(fingerprints) + 1)
    n_blocks = np.where(
        next_indices < ends, (ends - 1) // LANES - next_indices // LANES + 1, 0
    )
    all_queries = np.repeat(next_indices - 1, n_blocks)
    all_blocks = (all_queries + 1) // LANES + concat_ranges(n_blocks)
    for start in range(0, len(all_queries), COMPARISONS_AT_ONCE):
        queries, blocks = (
            indices[start : start + COMPARISONS_AT_ONCE]
            for indices in (all_queries, all_blocks)
        )
        n_skipped_low = np.maximum(queries + 1 - blocks * LANES, 0).astype(np.uint64)
        n_skipped_high = np.maximum((blocks + 1) * LANES - ends[queries], 0).astype(
            np.uint64
        )
        lane_masks = (_ALL_LANES << n_skipped_low) & (_ALL_LANES >> n_skipped_high)
        match_indices, match_masks = _find_lanes_within_radius(
            planes, fingerprints[queries], blocks, lane_masks, radius
        )
        row, lane = np.nonzero(unpack_bits(match_masks))
        yield queries[match_indices][row], blocks[match_indices][row] * LANES + lane


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block. Return the matching comparison indices and lane masks.

    The 64 distances of a comparison are stored as vertical counters, one word per binary digit. The counters are
    initialized to overflow when the distance exceeds `radius`, and a comparison is pruned once all its lanes overflow.
    """
    n_digits = max(radius.bit_length(), 2)
    initial_count = 2**n_digits - 1 - radius
    digits = [
        np.full(len(queries), _ALL_LANES * (initial_count >> digit & 1))
        for digit in range(n_digits)
    ]
    candidate_indices = np.arange(len(queries))
    for start_bit in range(0, BITS, 4):
        a, b, c, d = (
            planes[bit][blocks] ^ -(queries >> np.uint64(bit) & _ONE)
            for bit in range(start_bit, start_bit + 4)
        )
        digits[0], carry_ab = _carry_save_add(digits[0], a, b)
        digits[0], carry_cd = _carry_save_add(digits[0], c, d)
        digits[1], carry = _carry_save_add(digits[1], carry_ab, carry_cd)
        for digit in range(2, n_digits):
            digits[digit], carry = digits[digit] ^ carry, digits[digit] & carry
        lane_masks = lane_masks & ~carry
        if not lane_masks.all():
            active = np.flatnonzero(lane_masks)
            candidate_indices, queries, blocks, lane_masks, *digits = (
                array[active]
                for array in (candidate_indices, queries, blocks, lane_masks, *digits)
            )
    return candidate_indices, lane_masks


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and carry of three bits in each lane."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)
