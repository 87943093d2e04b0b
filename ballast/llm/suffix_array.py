"""NumPy suffix arrays, used to find the minimum owner id of every fixed-length substring."""

from __future__ import annotations

import numpy as np

from ballast.llm.arrays import (
    read_uint64_windows,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    slice_by_size,
)

_KASAI_BLOCK_SIZE = 64


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the suffix array of a byte array, using Larsson-Sadakane prefix doubling.

    Suffixes are first ranked by their leading seven bytes. Each round sorts only the groups that are
    still tied, by the rank of the suffix ``depth`` bytes ahead, which doubles the sorted prefix length.
    """
    n, depth = len(data), 7
    unsorted_idx = np.arange(n)
    # Store the prefix length in the lowest byte, so that the end of the data sorts before real zero bytes.
    keys = (read_uint64_windows(data, ">u8")[:n] >> 8 << 8) | np.minimum(
        n - unsorted_idx, depth
    ).astype(np.uint64)
    suffix_array = np.argsort(keys)
    keys = keys[suffix_array]
    ranks = np.full(n + 1, -1)
    while len(unsorted_idx):
        is_group_start = is_run_start(keys)
        ranks[suffix_array[unsorted_idx]] = np.maximum.accumulate(
            np.where(is_group_start, unsorted_idx, 0)
        )
        unsorted_idx = unsorted_idx[
            ~(is_group_start & np.append(is_group_start[1:], True))
        ]
        tied = suffix_array[unsorted_idx]
        keys = ranks[tied] * (n + 1) + ranks[tied + depth] + 1
        order = np.argsort(keys)
        suffix_array[unsorted_idx], keys, depth = tied[order], keys[order], 2 * depth
    return suffix_array


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor, capped at ``limit``.

    Uses Kasai's algorithm: in text order, each LCP is at most one byte shorter than the previous one.
    The text is split into blocks and the scan is vectorized across them, comparing eight bytes at a time.
    """
    n = len(data)
    uint64_windows = read_uint64_windows(data)
    predecessors = np.full(-(-n // _KASAI_BLOCK_SIZE) * _KASAI_BLOCK_SIZE, n)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    predecessors = predecessors.reshape(-1, _KASAI_BLOCK_SIZE)
    permuted_lcp = np.zeros_like(predecessors)
    length = np.zeros(len(predecessors), np.int64)
    for step in range(_KASAI_BLOCK_SIZE):
        pos = np.arange(step, predecessors.size, _KASAI_BLOCK_SIZE)
        prev_pos = predecessors[:, step]
        max_length = np.clip(n - np.maximum(pos, prev_pos), 0, limit)
        length = np.clip(length - 1, 0, max_length)
        active = np.flatnonzero(length < max_length)
        while len(active):
            diff_bits = (
                uint64_windows[pos[active] + length[active]]
                ^ uint64_windows[prev_pos[active] + length[active]]
            )
            n_equal = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            length[active] = np.minimum(length[active] + n_equal, max_length[active])
            active = active[(n_equal == 8) & (length[active] < max_length[active])]
        permuted_lcp[:, step] = length
    return permuted_lcp.ravel()[suffix_array]


def find_min_owners(
    data: np.ndarray,
    offsets: np.ndarray,
    owners: np.ndarray,
    span: int,
    shard_bytes: int,
) -> np.ndarray:
    """For each ``span``-byte window of each piece, return the minimum owner among the pieces that contain it.

    Pieces must be sorted by ascending owner and be at least ``span`` bytes long. They are split into
    shards, each with its own suffix array. The array yields the shard's distinct windows in sorted
    order, and these are merged with the windows of earlier shards by binary search.
    """
    n_windows = np.diff(offsets) - span + 1
    window_offsets = lengths_to_offsets(n_windows)
    result = np.empty(window_offsets[-1], np.int64)
    seen_windows = _SortedWindows(data, span)
    for pieces in slice_by_size(np.diff(offsets), shard_bytes):
        shard_start = offsets[pieces.start]
        shard = data[shard_start : offsets[pieces.stop]]
        suffix_array = build_suffix_array(shard)
        run_ids = np.cumsum(compute_lcp_array(shard, suffix_array, span) < span)

        # Exclude suffixes whose window would cross a piece boundary.
        window_id_by_pos = np.full(len(shard), -1)
        starts = concat_ranges(offsets[pieces] - shard_start, n_windows[pieces])
        window_id_by_pos[starts] = np.arange(len(starts))
        window_ids = window_id_by_pos[suffix_array]
        is_group_start = is_run_start(run_ids[window_ids >= 0])
        window_ids = window_ids[window_ids >= 0]
        group_starts = np.flatnonzero(is_group_start)
        min_owners = np.minimum.reduceat(
            np.repeat(owners[pieces], n_windows[pieces])[window_ids], group_starts
        )
        min_owners = seen_windows.merge(
            shard_start + starts[window_ids[group_starts]], min_owners
        )
        result[window_offsets[pieces.start] + window_ids] = min_owners[
            np.cumsum(is_group_start) - 1
        ]
    return result


class _SortedWindows:
    """Lexicographically sorted index of a text's distinct windows, storing a start offset and first owner for each."""

    def __init__(self, data: np.ndarray, span: int) -> None:
        self._windows = np.ndarray(len(data) - span + 1, f"S{span}", data, strides=(1,))
        self._eights = read_uint64_windows(data, ">u8")
        self._leads = np.zeros(0, np.uint64)
        self._starts = self._owners = np.zeros(0, np.int64)

    def merge(self, starts: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Insert sorted, distinct windows and return their owners. Existing windows keep their stored owner."""
        prefixes = self._eights[starts].astype(np.uint64)
        low, high = (
            np.searchsorted(self._leads, prefixes, side) for side in ("left", "right")
        )
        found = np.zeros(len(starts), bool)
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            stored = self._windows[self._starts[mid]]
            target = self._windows[starts[active]]
            is_equal = stored == target
            is_less = stored < target
            found[active] = is_equal
            low[active] = np.where(is_equal | is_less, mid + is_less, low[active])
            high[active] = np.where(is_less, high[active], mid)
            active = active[low[active] < high[active]]

        owners = owners.copy()
        owners[found] = self._owners[low[found]]
        self._leads = np.insert(self._leads, low[~found], prefixes[~found])
        self._starts = np.insert(self._starts, low[~found], starts[~found])
        self._owners = np.insert(self._owners, low[~found], owners[~found])
        return owners
