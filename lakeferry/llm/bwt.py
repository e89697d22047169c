"""Burrows-Wheeler transform (BWT) of string collections, and BWT merging by interleave refinement.

Based on Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). Longest common prefix (LCP)
computation and skipping of resolved blocks follow Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap
algorithm" (2017). Every string ends in SENTINEL; sentinels are treated as distinct and sort by position.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from lakeferry.llm.arrays import sizes_to_offsets, run_start_mask

SENTINEL = 0
# A position is packed with either two ranks or a few symbols into a single 63-bit sort key.
_POSITION_BITS = 21
MAX_SYMBOLS = 1 << _POSITION_BITS
MAX_STRIDE = 5


class SuffixShard(NamedTuple):
    """The suffix array and BWT of one shard of strings."""

    suffixes: np.ndarray
    bwt: np.ndarray


class MergedSuffixes(NamedTuple):
    """The merged suffix order of several shards."""

    # Maps each position in the merged order to its row in the concatenated shard BWTs.
    interleave: np.ndarray
    # LCP array: the length of the prefix each suffix shares with the previous one.
    common_prefixes: np.ndarray


def transform(symbols: np.ndarray) -> SuffixShard:
    """Build a shard's suffix array and BWT by prefix doubling, re-sorting only tied suffixes in each round."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"a shard holds at most {MAX_SYMBOLS} symbols")
    padded = np.append(symbols, np.zeros(MAX_STRIDE, np.uint8))
    prefix_keys, unterminated = _pack_symbols(
        padded[offset : offset + size] for offset in range(MAX_STRIDE)
    )
    positions = np.arange(size)
    rank = np.empty(size, np.int64)
    depth = MAX_STRIDE
    suffixes, block_starts = _sort_by_keys(prefix_keys, positions)
    block_starts |= ~unterminated[suffixes]
    tied = suffixes
    while True:
        rank[tied] = np.maximum.accumulate(positions * block_starts)
        unresolved = np.flatnonzero(_non_singleton_mask(block_starts))
        if not len(unresolved):
            return SuffixShard(suffixes, symbols[suffixes - 1])
        positions = positions[unresolved]
        tied = tied[unresolved]
        tied, block_starts = _sort_by_keys(
            rank[tied] << _POSITION_BITS | rank[tied + depth], tied
        )
        suffixes[positions] = tied
        depth *= 2


def merge(
    transforms: Sequence[np.ndarray], depth: int, stride: int = 1
) -> MergedSuffixes:
    """Sort the suffixes of all shards by their first `depth` symbols, using only the BWTs.

    Before each pass, the interleave is sorted by the first h symbols, and suffixes with the same h-prefix form a
    block. The pass scans the BWTs in that order and buckets each row by its preceding `stride` symbols, extending
    the sorted prefix by `stride`. Adjacent rows that come from different blocks for the first time have an LCP in
    [h, h + stride). Singleton blocks are fully resolved and are skipped in later passes.
    LCPs are therefore rounded down to whole strides and capped at `depth`, which must be a multiple of `stride`.
    """
    bwt = np.concatenate(transforms)
    if len(bwt) > MAX_SYMBOLS or stride > MAX_STRIDE or depth % stride:
        raise ValueError(
            f"cannot merge {len(bwt)} symbols to depth {depth} in strides of {stride}"
        )
    positions = np.arange(len(bwt))
    offsets = sizes_to_offsets([len(shard) for shard in transforms])
    # Within a shard, psi maps each row to the suffix one symbol shorter, and LF to the suffix one symbol longer.
    psi = np.concatenate(
        [
            np.argsort(shard, kind="stable") + offset
            for shard, offset in zip(transforms, offsets)
        ]
    )
    lf = np.empty_like(psi)
    lf[psi] = positions
    psi_steps, lf_steps = [positions], [positions]
    for _ in range(stride):
        psi_steps.append(psi[psi_steps[-1]])
        lf_steps.append(lf[lf_steps[-1]])
    prefix_keys, unterminated = _pack_symbols(bwt[rows] for rows in psi_steps[1:])
    bucket_keys, extensible = _pack_symbols(
        bwt[rows] for rows in reversed(lf_steps[:-1])
    )
    bucket_keys = bucket_keys * extensible
    extended_rows = lf_steps[-1]

    interleave, block_starts = _sort_by_keys(prefix_keys, positions)
    block_starts |= ~unterminated[interleave]
    common_prefixes = np.where(block_starts, 0, depth)
    sources = positions
    targets = np.flatnonzero(unterminated[interleave])
    for prefix_length in range(stride, depth, stride):
        rows, source_starts = interleave[sources], block_starts[sources]
        order = _sort_by_keys(bucket_keys[rows], positions[: len(rows)])[0][
            len(sources) - len(targets) :
        ]
        interleave[targets] = extended_rows[rows[order]]
        new_starts = targets[
            run_start_mask(np.cumsum(source_starts, dtype=np.int32)[order])
            & ~block_starts[targets]
        ]
        block_starts[new_starts], common_prefixes[new_starts] = True, prefix_length
        unresolved = _non_singleton_mask(source_starts)
        sources = sources.compress(unresolved)
        targets = targets.compress(unresolved[order])
    return MergedSuffixes(interleave, common_prefixes)


def _pack_symbols(columns: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return consecutive symbols packed into keys, zeroed from the first SENTINEL, and a mask of sentinel-free keys."""
    packed, unterminated = np.int64(0), True
    for symbols in columns:
        symbols = symbols * unterminated
        packed = packed << 8 | symbols
        unterminated = symbols != SENTINEL
    return packed, unterminated


def _sort_by_keys(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions sorted by key, and a mask marking the start of each run of equal keys."""
    packed = np.sort(keys << _POSITION_BITS | positions)
    return packed & (MAX_SYMBOLS - 1), run_start_mask(packed >> _POSITION_BITS)


def _non_singleton_mask(block_starts: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in blocks with more than one row, given a mask of block starts."""
    mask = ~block_starts
    mask[:-1] |= ~block_starts[1:]
    return mask
