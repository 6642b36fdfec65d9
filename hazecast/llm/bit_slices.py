"""Hamming distance search over bit-sliced fingerprints, where each machine word holds one bit of 64 fingerprints."""

from collections.abc import Iterable, Iterator

import numpy as np

from hazecast.llm.arrays import bounded_slices, lengths_to_offsets, concat_ranges

BITS = 64
_ALL_ONES_MASK = np.uint64(2**BITS - 1)
_BLOCKS_PER_BATCH = 1 << 15
# Candidates already match on contiguous bit ranges. A strided order reaches other bits early, whichever ranges match.
_PLANE_ORDER = [step * 23 % BITS for step in range(BITS)]
_PLANES_BETWEEN_CHECKS = 8

Pairs = tuple[np.ndarray, np.ndarray]


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: bit `lane` of `planes[bit, block]` is bit `bit` of fingerprint `64 * block + lane`."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> Iterator[Pairs]:
    """Yield bounded batches of all index pairs i < j in the same ragged row with Hamming distance at most `radius`."""
    planes = to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    stops = np.repeat(offsets[1:], np.diff(offsets))
    block_counts = np.where(starts < stops, (stops - 1) // BITS - starts // BITS + 1, 0)
    for batch in bounded_slices(lengths_to_offsets(block_counts), _BLOCKS_PER_BATCH):
        query_idx = np.repeat(np.arange(batch.start, batch.stop), block_counts[batch])
        block_idx = concat_ranges(starts[batch] // BITS, block_counts[batch])
        skip_low = starts[query_idx] - block_idx * BITS
        skip_high = (block_idx + 1) * BITS - stops[query_idx]
        lane_masks = (_ALL_ONES_MASK << skip_low.clip(0).astype(np.uint64)) & (
            _ALL_ONES_MASK >> skip_high.clip(0).astype(np.uint64)
        )
        query_idx, block_idx, lane_masks = _filter_within_radius(
            planes, fingerprints, query_idx, block_idx, lane_masks, radius
        )
        match_idx, lane_idx = np.nonzero(_unpack_bits(lane_masks))
        yield query_idx[match_idx], block_idx[match_idx] * BITS + lane_idx


def find_component_roots(num_nodes: int, edge_batches: Iterable[Pairs]) -> np.ndarray:
    """Return the smallest index in each node's connected component, using union-find."""
    roots = np.arange(num_nodes)
    for left, right in edge_batches:
        while (needs_merge := roots[left] != roots[right]).any():
            left = roots[left[needs_merge]]
            right = roots[right[needs_merge]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots


def _filter_within_radius(
    planes: np.ndarray,
    fingerprints: np.ndarray,
    query_idx: np.ndarray,
    block_idx: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clear lanes whose Hamming distance to the query exceeds `radius`, and drop blocks with no active lanes.

    Counter word d holds bit d of 64 distances. The counters are biased so that they overflow exactly
    when a distance exceeds the radius. A carry-save adder accumulates two difference planes at a time.
    """
    counter_width = max(radius.bit_length(), 1)
    bias = (1 << counter_width) - 1 - radius
    counters = [
        np.full(len(query_idx), _ALL_ONES_MASK * (bias >> digit & 1))
        for digit in range(counter_width)
    ]
    queries = fingerprints[query_idx]
    for step in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[bit][block_idx] ^ (_ALL_ONES_MASK * (queries >> bit & 1))
            for bit in _PLANE_ORDER[step : step + 2]
        )
        partial_sum = counters[0] ^ diff_a
        carry, counters[0] = (counters[0] & diff_a) | (
            partial_sum & diff_b
        ), partial_sum ^ diff_b
        for digit in range(1, counter_width):
            carry, counters[digit] = counters[digit] & carry, counters[digit] ^ carry
        lane_masks = lane_masks & ~carry
        if (step + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            query_idx, block_idx, lane_masks, queries, *counters = (
                array[active]
                for array in (query_idx, block_idx, lane_masks, queries, *counters)
            )
    return query_idx, block_idx, lane_masks


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
