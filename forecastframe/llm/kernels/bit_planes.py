"""Bit-sliced Hamming distance comparison that processes 64 fingerprints per machine word."""

from collections.abc import Iterator
from itertools import zip_longest

import numpy as np

LANES = 64
PLANES_PER_BATCH = 8
# Maximum number of (fingerprint, block of 64 candidates) comparisons held in memory at once.
COMPARISONS_PER_BATCH = 1 << 14
_ALL_LANES_MASK = np.uint64(2**64 - 1)


def link_ranges(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link each fingerprint to those in its row range within Hamming distance ``radius``.

    Returns each linked fingerprint paired with the smallest one in its local connected component,
    so there are fewer edges than fingerprints regardless of how many pairs match.
    """
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    for left, right in find_close_pairs(fingerprints, starts, ends, radius):
        roots = union_components(roots, node_ids[left], node_ids[right])
    has_parent = roots != np.arange(len(distinct))
    return distinct[has_parent], distinct[roots[has_parent]]


def find_close_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row pairs (i, j) with starts[i] <= j < ends[i] and distance <= radius."""
    planes = _to_bit_planes(fingerprints)
    n_blocks = np.where(ends > starts, (ends - 1) // LANES - starts // LANES + 1, 0)
    cumulative_blocks = np.cumsum(n_blocks)
    total = int(n_blocks.sum())
    for batch_start in range(0, total, COMPARISONS_PER_BATCH):
        comparison_ids = np.arange(
            batch_start, min(batch_start + COMPARISONS_PER_BATCH, total)
        )
        rows = np.searchsorted(cumulative_blocks, comparison_ids, side="right")
        blocks = (
            starts[rows] // LANES
            + comparison_ids
            - (cumulative_blocks[rows] - n_blocks[rows])
        )
        offsets = LANES * blocks
        lane_masks = _lane_mask_from(starts[rows] - offsets) & ~_lane_mask_from(
            ends[rows] - offsets
        )
        matches, lane_masks = _filter_within_radius(
            planes, fingerprints[rows], blocks, lane_masks, radius
        )
        match_indices, lane = np.nonzero(unpack_bits(lane_masks))
        yield rows[matches[match_indices]], offsets[matches[match_indices]] + lane


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the edges (left, right) into ``roots``; return each node's smallest reachable node."""
    while True:
        left, right = roots[left], roots[right]
        roots_differ = left != right
        if not roots_differ.any():
            return roots
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so that planes[p, b] holds bit p of each fingerprint in block b, one per lane."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    packed = np.packbits(unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    return np.where(
        lane < LANES,
        _ALL_LANES_MASK << np.clip(lane, 0, LANES - 1).astype(np.uint64),
        0,
    )


def _filter_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of comparisons with a lane within ``radius`` of the probe.

    Distances are also bit-sliced: ``counter_bits[k]`` holds bit k of 64 running distances. After
    each batch of planes, blocks whose lanes all exceed the radius are pruned.
    """
    candidates = np.arange(len(probes))
    counter_bits = [np.zeros_like(lane_masks) for _ in range(radius.bit_length())]
    for first_plane in range(0, 64, PLANES_PER_BATCH):
        differences = [
            planes[plane, blocks] ^ (-(probes >> plane & 1)).view(np.uint64)
            for plane in range(first_plane, first_plane + PLANES_PER_BATCH)
        ]
        overflow = _carry_save_add(counter_bits, differences)
        lane_masks = lane_masks & ~(overflow | _exceeds_limit(counter_bits, radius))
        keep = np.flatnonzero(lane_masks)
        candidates, probes, blocks, lane_masks = (
            candidates[keep],
            probes[keep],
            blocks[keep],
            lane_masks[keep],
        )
        counter_bits = [bit[keep] for bit in counter_bits]
        if not len(keep):
            break
    return candidates, lane_masks


def _carry_save_add(
    counter_bits: list[np.ndarray], addends: list[np.ndarray]
) -> np.ndarray:
    """Add one-bit planes to the counter with carry-save adders; return the overflowing lanes."""
    for position, bit in enumerate(counter_bits):
        carries = []
        for first, second in zip_longest(
            addends[::2], addends[1::2], fillvalue=np.uint64(0)
        ):
            half_sum = bit ^ first
            carries.append(bit & first | half_sum & second)
            bit = half_sum ^ second
        counter_bits[position], addends = bit, carries
    return np.bitwise_or.reduce(addends)


def _exceeds_limit(counter_bits: list[np.ndarray], limit: int) -> np.ndarray:
    greater = np.uint64(0)
    for position, bit in enumerate(counter_bits):
        greater = bit & greater if limit >> position & 1 else bit | greater
    return greater
