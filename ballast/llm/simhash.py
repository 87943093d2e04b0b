"""SimHash near-duplicate detection using a byte-position inverted index and count filtering.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 byte positions. The index
maps each (position, byte) to a posting list of fingerprints. Pairs that co-occur in at least 8 - d
posting lists become candidates and are verified by their exact Hamming distance.

A posting list keyed on a single byte would hold 1/256 of the corpus. However, at least half of a close
pair's matching bytes fall in the same half of the fingerprint. Fingerprints are therefore first
partitioned into cells by every such combination of bytes, and each cell indexes the remaining positions.
Oversized cells are split into blocks, and each pair of blocks (a tile) is processed independently.
Neither step loses any matches.
"""

from __future__ import annotations

import math
import string
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    inline_outer,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    size,
    spark_partition_id,
    struct,
    translate,
    when,
    xxhash64,
)

from ballast.llm.arrays import is_run_start, concat_ranges, slice_by_size
from ballast.llm.components import connected_components
from ballast.llm.decisions import join_decisions
from ballast.llm.frames import hash_bucket, words
from ballast.llm.joins import lookup_join
from ballast.sources.workspace import materialize, materialize_with_aggregates

_TILE_KEYS = ("mask", "cell", "low_block", "high_block")
_FINGERPRINTS_PER_GROUP = 20_000
_PAIRS_PER_CHUNK = 500_000


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``fingerprint`` (a long) and ``component_id``, its component's smallest id.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. They are deduplicated
    before the search, so exact duplicates add no candidate pairs. ``block_size`` bounds task memory and
    does not affect the result. See :func:`compute_fingerprints` for null, short, long and duplicate rows.
    Rows with a null id are linked like any other, and ``component_id`` is null if every id in the
    component is null. Other columns are ignored. Empty input returns no rows.
    """
    components = _with_component_min_key(
        compute_fingerprints(docs, shingle_words, id_col, text_col),
        max_distance,
        block_size,
    )
    return components.select(
        col("key.id").alias(id_col),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each :func:`find_near_duplicates` component, unchanged.

    Rows are compared by text, so rows with duplicate or null ids are all kept if their texts are dissimilar.
    """
    components = _with_component_min_key(
        compute_fingerprints(docs, shingle_words, id_col, text_col),
        max_distance,
        block_size,
    )
    decisions, aggregates = materialize_with_aggregates(
        components.select(
            "key", (col("key") != col("first")).cast("int").alias("decision")
        ),
        n_keys=count("*"),
    )
    retained = join_decisions(
        docs, struct(*_row_key(id_col, text_col)), decisions
    ).filter("decision = 0")
    return (
        retained
        if docs.count() == aggregates["n_keys"]
        else retained.dropDuplicates(["key"])
    ).select("row.*")


def compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, the bitwise majority of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. Every shingle in the full text counts, including repeats, and a
    tie gives a 0 bit. A text with fewer than ``shingle_words`` words forms a single shingle, and a text
    that is null or has no words gets fingerprint 0. The key is a struct of the id and a hash of the
    text. Rows with the same key are deduplicated.
    """
    lowercased = translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    # Include the partition id so that duplicate rows are only summed within a task, preventing overflow.
    group_cols = ["id", "text_hash", "task"]
    tokens = docs.select(
        *_row_key(id_col, text_col), spark_partition_id(), words(lowercased)
    ).toDF(*group_cols, "words")
    n_shingles = greatest(size("words") - shingle_words + 1, lit(1))
    shifted = (
        F.slice("words", offset + 1, n_shingles).alias(f"w{offset}")
        for offset in range(shingle_words)
    )
    shingles = tokens.select(*group_cols, inline_outer(arrays_zip(*shifted)))
    hashed = shingles.select(
        *group_cols,
        when(
            col("w0").isNotNull(), xxhash64(concat_ws(" ", *shingles.columns[3:]))
        ).alias("h"),
    )
    # Each sum packs two counters: bit i in its lower 32 bits and bit i + 32 in its upper 32 bits.
    sums = (
        F.sum(shiftright("h", bit).bitwiseAND(0x1_0000_0001)).alias(f"s{bit}")
        for bit in range(32)
    )
    bit_counts = hashed.groupBy(*group_cols).agg(count("h").alias("n"), *sums)
    bits = []
    for bit in range(64):
        n_set = shiftright(f"s{bit % 32}", bit - bit % 32).bitwiseAND(0xFFFF_FFFF)
        bits.append(
            when(2 * n_set > col("n"), _to_signed_int64(1 << bit))
            .otherwise(0)
            .cast("long")
        )
    return bit_counts.select(
        struct("id", "text_hash").alias("key"), reduce(add, bits).alias("fingerprint")
    ).distinct()


def _row_key(id_col: str, text_col: str) -> tuple[Column, Column]:
    return col(id_col).cast("long").alias("id"), xxhash64(text_col).alias("text_hash")


def _with_component_min_key(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Add ``first``, the minimum key (null ids last) in each row's connected component."""
    if not 0 <= max_distance < 8:
        raise ValueError(
            "max_distance must be from 0 to 7, so that linked fingerprints share a byte"
        )
    fingerprints = materialize(fingerprints)
    min_key = F.min(struct(isnull("key.id"), "key")).alias("least")
    nodes, aggregates = materialize_with_aggregates(
        fingerprints.groupBy("fingerprint").agg(min_key), n=count("*")
    )
    roots = connected_components(
        _build_edges(
            nodes.select("fingerprint"), aggregates["n"], max_distance, block_size
        )
    )
    with_roots = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    min_keys = members.groupBy("root").agg(F.min("least")["key"].alias("first"))
    return lookup_join(
        fingerprints,
        lookup_join(members, min_keys, ["root"]).select("fingerprint", "first"),
        ["fingerprint"],
    )


def _to_signed_int64(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _build_edges(
    nodes: DataFrame, n_nodes: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same connected components as all close pairs."""
    n_mask_bytes = math.ceil((8 - max_distance) / 2)
    byte_combos = (
        combo
        for half in (range(4), range(4, 8))
        for combo in combinations(half, n_mask_bytes)
    )
    masks = [
        lit(_to_signed_int64(sum(0xFF << 8 * pos for pos in combo))).cast("long")
        for combo in byte_combos
    ]
    members = nodes.select("*", explode(array(*masks)).alias("mask"))
    members = members.withColumn("cell", col("fingerprint").bitwiseAND(col("mask")))
    candidate_cells = (
        members.groupBy("mask", "cell").agg(count("*").alias("n")).filter("n > 1")
    )

    n_blocks = ceil(col("n") / block_size)
    tiles = (
        lookup_join(members, candidate_cells, ["mask", "cell"])
        .withColumn("block", hash_bucket(n_blocks, "fingerprint"))
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
    )
    n_groups = max(
        nodes.sparkSession.sparkContext.defaultParallelism,
        n_nodes // _FINGERPRINTS_PER_GROUP,
    )
    groups = tiles.select(
        hash_bucket(n_groups, *_TILE_KEYS).alias("group"), *_TILE_KEYS, "fingerprint"
    ).groupBy("group")
    return groups.applyInArrow(
        lambda table: _build_tile_edges(table, max_distance), "a LONG, b LONG"
    )


def _build_tile_edges(table: pa.Table, max_distance: int) -> pa.Table:
    table = table.sort_by([(name, "ascending") for name in _TILE_KEYS])
    is_tile_start = np.any(
        [is_run_start(table[name].to_numpy()) for name in _TILE_KEYS], axis=0
    )
    tile_ids = np.cumsum(is_tile_start)
    tile_offsets = np.append(np.flatnonzero(is_tile_start), len(is_tile_start))
    fingerprints, masks = (
        table[name].to_numpy().view(np.uint64) for name in ("fingerprint", "mask")
    )
    nodes, node_idx = np.unique(table["fingerprint"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    for chunk in slice_by_size(np.diff(tile_offsets) ** 2, _PAIRS_PER_CHUNK):
        rows = slice(tile_offsets[chunk.start], tile_offsets[chunk.stop])
        left, right = find_close_pairs(
            fingerprints[rows], masks[rows], tile_ids[rows], max_distance
        )
        roots = _union_pairs(roots, node_idx[rows][left], node_idx[rows][right])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})


def find_close_pairs(
    fingerprints: np.ndarray, masks: np.ndarray, tile_ids: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs in each tile whose Hamming distance is at most ``max_distance``.

    All rows in a tile must match on the bytes selected by its mask.
    """
    n, encoded_pairs = len(fingerprints), []
    for shift in range(0, 64, 8):
        rows = np.flatnonzero((masks >> shift) & 0xFF == 0)
        keys = tile_ids[rows] * 256 + ((fingerprints[rows] >> shift) & 0xFF).astype(
            np.int64
        )
        order = np.argsort(keys, kind="stable")
        postings = rows[order]
        keys = keys[order]
        positions = np.arange(len(rows))
        n_following = np.searchsorted(keys, keys, "right") - positions - 1
        encoded_pairs.append(
            np.repeat(postings, n_following) * n
            + postings[concat_ranges(positions + 1, n_following)]
        )
    pairs, n_matching_bytes = np.unique(
        np.concatenate(encoded_pairs), return_counts=True
    )
    left, right = np.divmod(pairs, n)
    is_candidate = (
        n_matching_bytes + np.bitwise_count(masks[left]) // 8 >= 8 - max_distance
    )
    left = left[is_candidate]
    right = right[is_candidate]
    is_close = (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )
    return left[is_close], right[is_close]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the pairs in a path-compressed union-find forest, where each root is its set's smallest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
