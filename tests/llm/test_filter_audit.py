"""Tests that compare positional popcounts and the filter audit with brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit

from ballast.llm import frames, joins, queries, statements
from ballast.llm.filter_audit import ExactDuplicateFilter, audit_filters
from ballast.llm.popcount import positional_popcounts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_duckdb,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, table

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def evaluate_filter_permutations(
    filter_names: str, filter_results: list[tuple[str, set[str], bool]]
) -> list[tuple]:
    """Compute the expected audit for every filter order from each row's (source, failed filters, is_good)."""
    steps, shapley = [], Counter()
    for source in {row[0] for row in filter_results}:
        source_rows = [row[1:] for row in filter_results if row[0] == source]
        for order in permutations(filter_names):
            remaining = source_rows
            for step, name in enumerate(order, 1):
                removed = [
                    is_good
                    for failed_filters, is_good in remaining
                    if name in failed_filters
                ]
                remaining = [row for row in remaining if name not in row[0]]
                redundant = sum(
                    name in failed_filters for failed_filters, _ in source_rows
                ) - len(removed)
                unique_fails = sum(
                    failed_filters == {name} for failed_filters, _ in source_rows
                )
                steps.append(
                    (
                        source,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique_fails,
                        sum(removed),
                    )
                )
                shapley[source, name] += len(removed)
    return [
        (*row, shapley[row[0], row[1][row[2] - 1]], row[1][row[2] - 1]) for row in steps
    ]


def test_positional_popcounts_match_per_bit_counts():
    group_sizes = np.array([1, 14, 15, 16, 2, 30, 5000, 300])
    words = np.random.default_rng(0).integers(0, 2**32, group_sizes.sum())
    words[-300:] = 2**32 - 1
    groups = np.split(words, np.cumsum(group_sizes)[:-1])
    expected = [
        [int((group >> bit & 1).sum()) for bit in range(32)] for group in groups
    ]
    assert positional_popcounts(words, group_sizes).tolist() == expected


@pytest.mark.parametrize(
    ("names", "max_broadcast"), [("abEcd", 1_000_000), ("Eab", 0), ("a", 0)]
)
def test_audit_matches_brute_force_permutations(
    spark, monkeypatch, names, max_broadcast
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", max_broadcast)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 50)
    rng = random.Random(0)
    texts = ["".join(rng.choices("abcdwxyz", k=rng.randrange(6))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, *["xb"] * 200, "z" * 100_000 + "d"]
    rows = [
        (i, text, rng.choice(["hot", "hot", "rare", "", None]))
        for i, text in enumerate(texts, -9)
    ]
    rows += [
        (None, "xb", "rare"),
        *[(None, "only without an id", "rare"), (900, "twice", "alone")] * 2,
    ]
    labels = [(rng.randrange(600), rng.choice([0, 1, None])) for _ in range(300)] + [
        (None, 1)
    ]

    def fails_filter(name, doc_id, text):
        if name != "E":
            return name in (text or "")
        matching_ids = (
            i
            for i, other_text, _ in rows
            if i is not None and (other_text or "") == (text or "")
        )
        return any(doc_id is None or i < doc_id for i in matching_ids)

    filter_results = [
        (
            source or "",
            {name for name in names if fails_filter(name, i, text)},
            i is not None and (i, 1) in labels,
        )
        for i, text, source in rows
    ]
    filters = {
        name: ExactDuplicateFilter() if name == "E" else col("text").contains(name)
        for name in names
    }
    docs = with_conflicting_columns(table(spark, SCHEMA, rows))
    labels_df = with_conflicting_columns(table(spark, "doc_id INT, good INT", labels))
    assert_rows_equal(
        audit_filters(docs, filters, labels_df, {"good_lost": col("good") == 1}),
        evaluate_filter_permutations(names, filter_results),
    )


def test_named_filters_without_labels(spark):
    docs = table(spark, SCHEMA, [(1, "a", "s"), (2, "a", "s"), (3, "long", "s")])
    result = audit_filters(
        docs,
        {"short": length("text") < 2, "copy": ExactDuplicateFilter()},
        separator=">",
    )
    assert_rows_equal(
        result.select(
            "filter_order",
            "filter",
            "kept",
            "removed",
            "redundant",
            "unique_fails",
            "shapley",
        ),
        [
            ("short>copy", "short", 1, 2, 0, 1, 3),
            ("short>copy", "copy", 1, 0, 1, 0, 1),
            ("copy>short", "copy", 2, 1, 0, 0, 1),
            ("copy>short", "short", 1, 1, 1, 1, 3),
        ],
    )


def test_handles_empty_input_and_rejects_too_many_filters(spark):
    empty_df = table(spark, SCHEMA, [])
    assert audit_filters(empty_df, {"copy": ExactDuplicateFilter()}).collect() == []
    with pytest.raises(ValueError, match="1 to 5 filters"):
        audit_filters(empty_df, dict.fromkeys("abcdef", lit(True)))


def test_filter_interactions_query_matches_duckdb(spark, medium_dir):
    result = queries.filter_interactions(spark, medium_dir)
    assert_matches_duckdb(result, medium_dir, statements.FILTER_INTERACTIONS)
