"""Minimizer anchors: hashes shared by identical text windows, regardless of their position.

A window's anchor is the minimum hash among its substrings of about half its length (a minimizer).
Adjacent windows usually share it, so a text splits into a few runs with one anchor each.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ballast.llm.arrays import (
    read_uint64_windows,
    is_run_start,
    concat_ranges,
    splitmix64,
    slice_by_size,
)

MIN_SPAN = 16

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Small enough for one chunk's hashes to fit in the CPU cache.
_BYTES_PER_CHUNK = 1 << 16


class WindowRuns(NamedTuple):
    """Runs of consecutive windows. ``start`` is the first window's offset in the concatenated texts."""

    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray

    def take(self, rows: np.ndarray) -> WindowRuns:
        return WindowRuns(*(column[rows] for column in self))

    def extended(self, *others: WindowRuns) -> WindowRuns:
        return WindowRuns(*map(np.concatenate, zip(self, *others)))


def split_at_anchors(data: np.ndarray, offsets: np.ndarray, span: int) -> WindowRuns:
    """Group all ``span``-byte windows that lie within a single text into runs, in text order."""
    chunk_runs = []
    for text_slice in slice_by_size(np.diff(offsets), _BYTES_PER_CHUNK):
        bounds = offsets[text_slice.start : text_slice.stop + 1]
        if bounds[-1] - bounds[0] >= span:
            chunk_runs.append(_split_chunk(data[bounds[0] : bounds[-1]], bounds, span))
    return WindowRuns(
        np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    ).extended(*chunk_runs)


def explode_windows(data: np.ndarray, runs: WindowRuns, span: int) -> WindowRuns:
    """Explode runs into single-window runs, each anchored by a hash of the entire window."""
    starts = concat_ranges(runs.start, runs.n_windows)
    words = read_uint64_windows(data)
    anchors = np.zeros(len(starts), np.uint64)
    for shift in (*range(0, span - 8, 8), span - 8):
        anchors = splitmix64(anchors ^ words[starts + shift])
    return WindowRuns(starts, np.ones(len(starts), np.int64), anchors)


def _split_chunk(data: np.ndarray, bounds: np.ndarray, span: int) -> WindowRuns:
    substring_length = 8 * (span // MIN_SPAN)
    words = read_uint64_windows(data) * _HASH_MULTIPLIER
    n_substrings = len(data) - substring_length + 1
    words ^= words >> 32
    hashes = words[:n_substrings] * _HASH_MULTIPLIER
    for shift in range(8, substring_length, 8):
        hashes += words[shift : shift + n_substrings]
        hashes *= _HASH_MULTIPLIER

    # Compute the sliding minimum over each window's substrings by doubling the range each entry covers.
    n_covered = 1
    substrings_per_window = span - substring_length + 1
    while n_covered < substrings_per_window:
        step = min(n_covered, substrings_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step

    # Also split runs at the start of each text, and where windows start to overlap the next text.
    text_ends = bounds - bounds[0]
    is_start = is_run_start(hashes)
    breaks = np.concatenate([text_ends, text_ends - span + 1])
    is_start[breaks[(breaks >= 0) & (breaks < len(is_start))]] = True
    starts = np.flatnonzero(is_start)
    is_within_text = (
        starts + span <= text_ends[np.searchsorted(text_ends, starts, "right")]
    )
    runs = WindowRuns(
        starts + bounds[0],
        np.diff(starts, append=len(is_start)),
        splitmix64(hashes[starts]),
    )
    return runs.take(is_within_text)
