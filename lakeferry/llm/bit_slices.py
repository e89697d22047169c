"""Bit-sliced Hamming distance search that compares one fingerprint with 64 others at a time."""

from collections.abc import Iterator

import numpy as np

from lakeferry.llm.arrays import chunk_by_size, concat_ranges

BITS = 64
_LANES = 64
_LOWER_LANE_MASKS = np.array(
    [(1 << lanes) - 1 for lanes in range(_LANES + 1)], np.uint64
)
_BLOCKS_PER_BATCH = 1 << 14
_PLANES_BETWEEN_CHECKS = 8


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def find_hamming_pairs(
    values: np.ndarray, group_sizes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs whose values share a group and differ in at most `radius` bits.

    `values` must be unsigned and contiguous by group. Each value is compared with the 64-value blocks that
    contain the remainder of its group.
    """
    planes = _to_bit_planes(values)
    positions = np.arange(len(values))
    group_ends = np.repeat(np.cumsum(group_sizes), group_sizes)
    first_blocks = (positions + 1) // _LANES
    block_counts = np.where(
        positions + 1 < group_ends, (group_ends - 1) // _LANES - first_blocks + 1, 0
    )
    for chunk in chunk_by_size(block_counts, _BLOCKS_PER_BATCH):
        query_idx = np.repeat(positions[chunk], block_counts[chunk])
        block_idx = concat_ranges(first_blocks[chunk], block_counts[chunk])
        group_mask = _LOWER_LANE_MASKS[
            np.clip(group_ends[query_idx] - block_idx * _LANES, 0, _LANES)
        ]
        lane_mask = (
            group_mask
            & ~_LOWER_LANE_MASKS[np.clip(query_idx + 1 - block_idx * _LANES, 0, _LANES)]
        )
        query_idx, block_idx, lane_mask = _filter_within_radius(
            planes, values, query_idx, block_idx, lane_mask, radius
        )
        row, lane = np.nonzero(unpack_bits(lane_mask))
        yield query_idx[row], block_idx[row] * _LANES + lane


def _to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose values into bit planes, where row b holds bit b of every value, packed 64 per word."""
    columns = unpack_bits(np.pad(values, (0, -len(values) % _LANES))).T
    return np.ascontiguousarray(np.packbits(columns, axis=1, bitorder="little")).view(
        "<u8"
    )


def _filter_within_radius(
    planes: np.ndarray,
    values: np.ndarray,
    query_idx: np.ndarray,
    block_idx: np.ndarray,
    lane_mask: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clear lanes whose Hamming distance from the query exceeds `radius`, and drop blocks with no active lanes."""
    # Each lane has a bit-sliced counter (one array per bit), initialized to overflow once the distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    initial_count = (1 << counter_bits) - 1 - radius
    counter = [
        np.full(len(query_idx), _LOWER_LANE_MASKS[_LANES * (initial_count >> i & 1)])
        for i in range(counter_bits)
    ]
    for first_plane in range(0, BITS, _PLANES_BETWEEN_CHECKS):
        query_values = values[query_idx]
        for bit in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            diff_a, diff_b = (
                planes[plane][block_idx] ^ -(query_values >> plane & 1)
                for plane in (bit, bit + 1)
            )
            # A carry-save adder adds the mismatches from two planes to the lowest counter bit with a single carry.
            partial_sum = counter[0] ^ diff_a
            counter[0], carry = partial_sum ^ diff_b, (counter[0] & diff_a) | (
                partial_sum & diff_b
            )
            for i in range(1, counter_bits):
                counter[i], carry = counter[i] ^ carry, counter[i] & carry
            lane_mask = lane_mask & ~carry
        active_idx = np.flatnonzero(lane_mask)
        query_idx, block_idx, lane_mask, *counter = (
            array[active_idx] for array in (query_idx, block_idx, lane_mask, *counter)
        )
    return query_idx, block_idx, lane_mask
