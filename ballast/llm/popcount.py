"""Positional population counts using carry-save adders (Harley-Seal)."""

from __future__ import annotations

import numpy as np

from ballast.llm.arrays import lengths_to_offsets, concat_ranges

# Eleven full adders reduce 15 words to 4 bit planes, which encode the counts for all 32 bit positions.
_BLOCK_SIZE = 15


def positional_popcounts(words: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Count the set bits at each bit position for each group of consecutive 32-bit words.

    Every entry of ``group_sizes`` must be at least 1. The addition is vectorized across all blocks and groups.
    """
    block_offsets = lengths_to_offsets(-(-group_sizes // _BLOCK_SIZE))
    blocks = np.zeros((block_offsets[-1], _BLOCK_SIZE), "<u4")
    blocks.ravel()[concat_ranges(block_offsets[:-1] * _BLOCK_SIZE, group_sizes)] = words
    counts = np.zeros((len(blocks), 32), np.uint8)
    addends = list(blocks.T)
    weight = 1
    while addends:
        bit_plane, carries = addends[0], []
        for left, right in zip(addends[1::2], addends[2::2]):
            partial_sum = left ^ right
            carries.append(left & right | partial_sum & bit_plane)
            bit_plane = partial_sum ^ bit_plane
        counts += weight * np.unpackbits(
            bit_plane.view(np.uint8), bitorder="little"
        ).reshape(-1, 32)
        addends, weight = carries, 2 * weight
    return np.add.reduceat(counts, block_offsets[:-1], dtype=np.int64)
