"""Tests for suffix arrays against naive sorting, and passage deduplication against brute-force window matching."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from ballast.llm.anchors import split_at_anchors
from ballast.llm.arrays import lengths_to_offsets, concat_ranges
from ballast.llm.suffix_array import (
    compute_lcp_array,
    find_min_owners,
    build_suffix_array,
)
from ballast.llm.suffix_dedup import remove_repeated_passages
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose

CHUNKS = st.sampled_from([b"\0", b"a", b"\xff", b" ", b"a" * 20, b"\0" * 9, b"abab"])
BYTE_STRINGS = st.lists(CHUNKS, max_size=40).map(b"".join)
hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def concat_with_offsets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets(
        np.array([len(text) for text in texts], int)
    )


def brute_force_dedup(rows: list[tuple], span: int) -> Counter:
    seen, result = set(), Counter()
    for doc_id, group in groupby(
        sorted(rows, key=lambda row: (row[0] is None, row[0])), lambda row: row[0]
    ):
        texts = [(text or "").encode() for _, text in group]
        for text in texts:
            removed_mask = np.zeros(len(text), bool)
            for pos in range(len(text) - span + 1):
                removed_mask[pos : pos + span] |= text[pos : pos + span] in seen
            removed_spans = np.flatnonzero(
                np.diff(removed_mask, prepend=False, append=False)
            ).reshape(-1, 2)
            kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
            result[
                doc_id,
                len(text),
                removed_mask.sum(),
                tuple(map(tuple, removed_spans.tolist())),
                kept_bytes,
            ] += 1
        seen.update(
            text[pos : pos + span]
            for text in texts
            for pos in range(len(text) - span + 1)
        )
    return result


@hypothesis_settings
@given(BYTE_STRINGS.filter(len), st.integers(1, 80))
def test_suffix_and_lcp_arrays_match_reference(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert compute_lcp_array(data, suffix_array, limit).tolist() == [
        0,
        *(min(limit, n) for n in lcp_lengths),
    ]


@hypothesis_settings
@given(
    st.lists(BYTE_STRINGS.filter(lambda text: len(text) >= 16), min_size=1, max_size=8),
    st.sampled_from([1, 150, 9999]),
)
def test_finds_min_owner_of_each_window_across_shards(pieces, shard_bytes):
    owners = np.arange(len(pieces)) // 2
    min_owners = {}
    windows = [
        (piece[pos : pos + 16], owner)
        for piece, owner in zip(pieces, owners)
        for pos in range(len(piece) - 15)
    ]
    expected = [min_owners.setdefault(window, owner) for window, owner in windows]
    assert (
        find_min_owners(*concat_with_offsets(pieces), owners, 16, shard_bytes).tolist()
        == expected
    )


@hypothesis_settings
@given(st.lists(BYTE_STRINGS, max_size=6), st.sampled_from([16, 31, 50]))
def test_pieces_cover_each_window_once_and_equal_windows_share_an_anchor(texts, span):
    data, offsets = concat_with_offsets(texts)
    pieces = split_at_anchors(data, offsets, span)
    anchors = {}
    starts = concat_ranges(pieces.start, pieces.n_windows)
    assert starts.tolist() == [
        pos for a, b in zip(offsets, offsets[1:]) for pos in range(a, b - span + 1)
    ]
    for pos, anchor in zip(starts, np.repeat(pieces.anchor, pieces.n_windows)):
        assert anchors.setdefault(data[pos : pos + span].tobytes(), anchor) == anchor


@pytest.mark.parametrize(
    "sizes",
    [
        {"span": 50},
        {"span": 50, "part_bytes": 9_000, "shard_bytes": 700, "hot_documents": 5},
        {"span": 17, "part_bytes": 30_000},
    ],
    ids=["one part", "many parts, shards and hot anchors", "short span"],
)
def test_deduplication_matches_brute_force(spark, sizes):
    rng = random.Random(0)
    shared = prose(0, 400, "abcdeé😀")
    slice_bounds = [sorted(rng.sample(range(len(shared)), 2)) for _ in range(60)]
    texts = [
        f"{prose(i, 9)}{shared[a : min(b, a + 120)]}{prose(-i, 9)}"
        for i, (a, b) in enumerate(slice_bounds, 1)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        shared,
        shared,
        *[prose(99, 30)] * 20,
        prose(98, 20) * 3,
        "ab" * 40,
        "ba" * 30,
    ]
    # Repeats that are one byte too short, exactly long enough, or split across adjacent documents.
    digits = "".join(map(str, range(100, 150)))
    texts += [
        digits,
        f"<{digits[:49]}>",
        f"<{digits[50:100]}>",
        digits[:25],
        digits[25:50],
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        (600, prose(97, 30)),
        (600, prose(97, 30)),
        (600, shared),
        (None, prose(97, 30)),
        (None, prose(96, 30)),
    ]

    result = remove_repeated_passages(documents(spark, rows), **sizes).collect()
    actual = Counter(
        (*row[:3], tuple(map(tuple, row.removed)), bytes(row.kept)) for row in result
    )
    assert actual == brute_force_dedup(rows, sizes["span"])


def test_spreads_null_ids_across_partitions_and_handles_heavy_duplication(spark):
    rows = [
        (1, prose(0, 12)),
        *((None, prose(i, 40)) for i in range(200)),
        *[(None, prose(0, 20))] * 70_000,
    ]
    result = remove_repeated_passages(documents(spark, rows), part_bytes=1 << 20)
    counts = (
        result.groupBy("doc_id", "n_removed", spark_partition_id()).count().collect()
    )
    assert (
        sum(row["count"] for row in counts if row.n_removed == len(prose(0, 12)))
        == 70_001
    )
    unchanged_counts = [row["count"] for row in counts if not row.n_removed]
    assert sum(unchanged_counts) == 200 and max(unchanged_counts) < 70


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")], [(1, prose(1, 50)), (2, prose(2, 50))]]
)
def test_preserves_texts_without_duplicates(spark, rows):
    result = remove_repeated_passages(documents(spark, rows)).collect()
    assert sorted((row.doc_id, bytes(row.kept).decode()) for row in result) == [
        (i, text or "") for i, text in rows
    ]


def test_texts_are_shuffled_once(spark):
    result = remove_repeated_passages(
        documents(spark, [(i, prose(1, 50)) for i in range(9)]), part_bytes=900
    )
    result.collect()
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    shuffles = [
        line
        for line in final_plan.splitlines()
        if "- Exchange" in line and "part#" in line
    ]
    assert len(shuffles) == 1, final_plan
