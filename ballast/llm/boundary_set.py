"""A Roaring-style set of offsets that supports select (k-th smallest) queries.

Offsets are grouped by their upper bits. Each group stores its lower 16 bits in the smallest container:
an array for sparse offsets (e.g. line ends), a bitmap for dense ones (e.g. word ends), or runs for
consecutive ones (e.g. character ends). The set uses at most about one bit per position.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np

CONTAINER_SPAN = 1 << 16

_BITMAP_BYTES = CONTAINER_SPAN // 8


class ArrayContainer:
    """Stores members as a sorted array."""

    def __init__(self, is_member: np.ndarray) -> None:
        self.members = np.flatnonzero(is_member).astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.members[rank])


class BitmapContainer:
    """Stores one bit per position, packed into 64-bit words."""

    def __init__(self, is_member: np.ndarray) -> None:
        self.words = np.zeros(CONTAINER_SPAN // 64, "<u8")
        packed = np.packbits(is_member, bitorder="little")
        self.words.view(np.uint8)[: len(packed)] = packed

    def select(self, rank: int) -> int:
        word_index, rank = _locate(np.bitwise_count(self.words), rank)
        word = int(self.words[word_index])
        for _ in range(rank):
            word &= word - 1
        return 64 * word_index + (word & -word).bit_length() - 1


class RunContainer:
    """Stores the first and last member of each run of consecutive members."""

    def __init__(self, is_member: np.ndarray) -> None:
        edges = np.flatnonzero(np.diff(is_member, prepend=False, append=False))
        self.firsts = edges[::2].astype(np.uint16)
        self.lasts = (edges[1::2] - 1).astype(np.uint16)

    def select(self, rank: int) -> int:
        run_index, rank = _locate(self.lasts.astype(np.int64) - self.firsts + 1, rank)
        return int(self.firsts[run_index]) + rank


class BoundarySet:
    """A compressed set of the positions at which a mask is true.

    ``cumulative[i]`` counts the members before container i, and ``keys[i]`` holds its upper bits.
    """

    def __init__(self, is_member: np.ndarray) -> None:
        self.keys = []
        self.containers = []
        self.cumulative = [0]
        for key, start in enumerate(range(0, len(is_member), CONTAINER_SPAN)):
            chunk = is_member[start : start + CONTAINER_SPAN]
            if cardinality := np.count_nonzero(chunk):
                n_runs = cardinality - np.count_nonzero(chunk[1:] & chunk[:-1])
                sizes = {
                    ArrayContainer: 2 * cardinality,
                    RunContainer: 4 * n_runs,
                    BitmapContainer: _BITMAP_BYTES,
                }
                self.keys.append(key)
                self.containers.append(min(sizes, key=sizes.get)(chunk))
                self.cumulative.append(self.cumulative[-1] + int(cardinality))

    def __len__(self) -> int:
        return self.cumulative[-1]

    def select(self, rank: int) -> int:
        """Return the member at zero-based ``rank`` by finding its container and selecting within it."""
        if not 0 <= rank < len(self):
            raise IndexError(f"a set of {len(self)} offsets has no rank {rank}")
        index = bisect_right(self.cumulative, rank) - 1
        return self.keys[index] * CONTAINER_SPAN + self.containers[index].select(
            rank - self.cumulative[index]
        )


def _locate(counts: np.ndarray, rank: int) -> tuple[int, int]:
    """Given per-group counts, return the index of the group containing ``rank`` and the rank within it."""
    ends = np.cumsum(counts, dtype=np.int64)
    index = int(np.searchsorted(ends, rank, "right"))
    return index, rank - int(ends[index]) + int(counts[index])
