"""Tests for graph-based nearest neighbour search against brute-force scoring."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from ballast.llm.neighbours import build_index, find_nearest_neighbours, estimate_probes
from ballast.llm.pruned_graph import robust_prune
from tests.llm.support import with_conflicting_columns
from tests.support import table

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
LENGTH_DISTRIBUTIONS = {
    "equal": lambda rng, n: np.ones(n),
    "lognormal 0.25": lambda rng, n: rng.lognormal(0, 0.25, n),
    "lognormal 0.5": lambda rng, n: rng.lognormal(0, 0.5, n),
    "lognormal 1": lambda rng, n: rng.lognormal(0, 1, n),
    "uniform": lambda rng, n: rng.uniform(0.1, 1, n),
    "one huge": lambda rng, n: np.where(np.arange(n) == 77, 1e6, 1),
}


def search(spark, rows, k, query_filter="true", shard_size=6000, **options):
    vectors_df = with_conflicting_columns(table(spark, SCHEMA, rows))
    neighbours = defaultdict(list)
    index = build_index(vectors_df, shard_size=shard_size)
    for row in sorted(
        find_nearest_neighbours(
            index, vectors_df.filter(query_filter), k, **options
        ).collect()
    ):
        assert row.rank == len(neighbours[row.query_id]) + 1
        neighbours[row.query_id].append((row.vec_id, row.score))
    return neighbours


def recall(vectors, neighbours) -> float:
    recalls = []
    for query_id in range(0, len(vectors), 20):
        scores = np.where(
            np.arange(len(vectors)) == query_id, -np.inf, vectors @ vectors[query_id]
        )
        ids, actual_scores = zip(*neighbours[query_id])
        assert len(set(ids)) == 20 and list(actual_scores) == sorted(
            actual_scores, reverse=True
        )
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        recalls.append(len(set(ids) & set(np.argsort(-scores)[:20])) / 20)
    return np.mean(recalls)


@pytest.mark.parametrize("lengths", LENGTH_DISTRIBUTIONS)
def test_recall_on_unclustered_vectors_across_shards(spark, lengths):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 48))
    vectors *= (
        LENGTH_DISTRIBUTIONS[lengths](rng, 4000) / np.linalg.norm(vectors, axis=1)
    )[:, None]
    neighbours = search(
        spark,
        list(enumerate(vectors.tolist())),
        20,
        "vec_id % 20 = 0",
        shard_size=1200,
        block_size=120,
    )
    assert recall(vectors, neighbours) >= 0.95


def test_recall_in_full_shard_with_skewed_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 64)) * rng.lognormal(0, 1, (6000, 1))
    neighbours = search(
        spark, list(enumerate(vectors.tolist())), 20, "vec_id % 20 = 0", shard_size=9000
    )
    assert recall(vectors, neighbours) >= 0.95


def test_probe_count_stays_stable_as_clustered_data_grows(spark):
    rng, probe_counts = np.random.default_rng(0), []
    for n in (2000, 8000):
        vectors = (
            rng.normal(size=(n, 48))
            + 3 * rng.normal(size=(n // 200, 48))[rng.integers(0, n // 200, n)]
        )
        vectors *= rng.lognormal(0, 0.5, (n, 1))
        vectors_df = table(spark, SCHEMA, enumerate(vectors.tolist()))
        neighbours = defaultdict(list)
        index = build_index(vectors_df, shard_size=250)
        queries_df = vectors_df.filter("vec_id % 20 = 0")
        probe_counts.append(estimate_probes(index, queries_df, 20))
        for row in sorted(
            find_nearest_neighbours(
                index, queries_df, 20, probes=probe_counts[-1]
            ).collect()
        ):
            neighbours[row.query_id].append((row.vec_id, row.score))
        assert index.nodes.count() == n and recall(vectors, neighbours) >= 0.95
    assert (
        probe_counts[1] <= probe_counts[0] + 3
        and probe_counts[1] < index.cells.count() / 3
    )


def test_oversized_cell_is_split_and_probing_all_cells_gives_full_recall(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 8))
    vectors_df = table(spark, SCHEMA, enumerate(vectors.tolist()))
    neighbours = defaultdict(list)
    index = build_index(vectors_df, shard_size=50, sample_size=48)
    assert (
        index.cells.count()
        <= 3
        < index.nodes.select("cell", "shard").distinct().count()
    )
    for row in sorted(
        find_nearest_neighbours(
            index, vectors_df.filter("vec_id % 20 = 0"), 20, probes=600
        ).collect()
    ):
        neighbours[row.query_id].append((row.vec_id, row.score))
    assert recall(vectors, neighbours) == 1


def test_breaks_ties_between_duplicates_by_smallest_id_across_shards(spark):
    random_vectors = np.random.default_rng(1).normal(size=(400, 8)).tolist()
    rows = [
        (i, [9.0] * 8 if i % 3 == 0 else vector)
        for i, vector in enumerate(random_vectors)
    ]
    neighbours = search(spark, rows, 5, "vec_id IN (3, 300)", shard_size=100)
    assert neighbours == {
        3: [(i, 648.0) for i in (0, 6, 9, 12, 15)],
        300: [(i, 648.0) for i in (0, 3, 6, 9, 12)],
    }


def test_handles_invalid_short_and_duplicate_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (2, [2.0]),
        (3, [-1.0, 1e150]),
        (None, [5.0, 5.0]),
        *enumerate(invalid, 10),
    ]
    assert search(spark, rows, 20) == {
        1: [(2, 2.0), (3, -1.0)],
        2: [(1, 2.0), (3, -2.0)],
        3: [(1, -1.0), (2, -2.0)],
    }


@pytest.mark.parametrize("rows", [[], [(1, [1.0])], [(1, None)]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    assert search(spark, rows, 3) == {}


def test_pruning_drops_candidates_occluded_by_selected_neighbour():
    angles = np.array([0, 0.3, 0.35, -0.5, 2.0])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    candidates = np.array([[4, 3, 2, 1, 5]])
    assert robust_prune(points, np.array([0]), candidates, 4, 1.0).tolist() == [
        [1, 3, 5, 5]
    ]
    assert robust_prune(points, np.array([0]), candidates, 4, 1.2).tolist() == [
        [1, 3, 4, 5]
    ]
