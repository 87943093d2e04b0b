"""Tests that joining decisions by key, by bit-packed row position and by shuffle gives the same result."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import array, concat, explode, length, lit, struct, xxhash64

from ballast.llm import frames
from ballast.llm.decisions import join_decisions
from ballast.llm.mixing import apply_mix, mix_sources
from ballast.llm.simhash import drop_near_duplicates
from tests.llm.support import documents, prose
from tests.support import assert_rows_equal, collect_sorted_rows, settings_of, table

# Covers sparse, null and duplicate ids, a null text, and duplicate rows.
ROWS = [(n * 10**15 - 2**62, "x" * n) for n in range(400)] + [
    (None, "a"),
    (None, "ab"),
    (7, "abc"),
    (7, None),
] * 2


@pytest.fixture
def stored(spark, tmp_path):
    def round_trip_parquet(df):
        df.write.parquet(str(tmp_path / "docs"))
        return spark.read.parquet(str(tmp_path / "docs"))

    return round_trip_parquet


def apply_length_decisions(docs):
    join_key = struct("doc_id", xxhash64("text").alias("hash"))
    decisions = docs.select(
        join_key.alias("key"), (length("text") % 6).alias("decision")
    ).distinct()
    return join_decisions(docs, join_key, decisions)


def assert_decisions_match_length(result, docs) -> None:
    expected = Counter((tuple(row), len(row.text or "") % 6) for row in docs.collect())
    assert (
        Counter((tuple(row), decision) for row, _, decision in result.collect())
        == expected
    )


def get_query_plan(spark, df, capsys) -> str:
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        df.select("*").explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("bound", "route"),
    [(1_000_000, "key"), (100, "place"), (24, "shuffle"), (-1, "shuffle")],
)
def test_every_join_strategy_assigns_correct_decisions(
    spark, stored, monkeypatch, capsys, bound, route
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", bound)
    conflicting_columns = dict.fromkeys(
        ["key", "word", "bit", "decision", "_metadata"], lit("extra")
    )
    docs = stored(documents(spark, ROWS).withColumns(conflicting_columns))
    result = apply_length_decisions(docs)
    plan = get_query_plan(spark, result, capsys)
    assert ("row_index" in plan, "hashpartitioning" in plan) == (
        route == "place",
        route == "shuffle",
    )
    assert_decisions_match_length(result, docs)


def test_long_runs_of_unmatched_rows_default_to_zero(spark, stored, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", 100)
    docs = stored(spark.range(0, 300, 1, 1))
    join_key = struct("id", lit(0).alias("hash"))
    decisions = docs.filter("id BETWEEN 63 AND 128").select(
        join_key.alias("key"), lit(1).alias("decision")
    )
    result = join_decisions(docs, join_key, decisions).select("row.id", "decision")
    assert_rows_equal(result, [(n, int(63 <= n <= 128)) for n in range(300)])


def test_assigns_decisions_to_rows_without_unique_file_position(
    spark, stored, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", 100)
    in_memory_docs = documents(spark, ROWS)
    docs = stored(in_memory_docs)
    exploded_docs = docs.withColumn(
        "text", explode(array("text", concat("text", lit("y"))))
    )
    for df in (
        in_memory_docs,
        exploded_docs,
        docs.union(docs),
        docs.filter("length(text) > 9").repartition(5),
        docs.limit(0),
    ):
        assert_decisions_match_length(apply_length_decisions(df), df)


def test_positional_join_matches_key_join_for_dedup_and_mixing(
    spark, stored, monkeypatch, capsys
):
    rows = [
        (None if n % 50 == 0 else n, prose(n % 120, 20), "ab"[n % 2] if n % 7 else None)
        for n in range(300)
    ]
    docs = stored(
        table(
            spark, "doc_id BIGINT, text STRING, source STRING", rows + rows[:3]
        ).repartition(2)
    )
    mix = mix_sources(docs, (3, 1, 2), budget=1.5)
    stages = (drop_near_duplicates, lambda df: apply_mix(df, mix))
    key_join_results = [collect_sorted_rows(stage(docs)) for stage in stages]
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", 100)
    for stage, expected in zip(stages, key_join_results):
        result = stage(docs)
        assert "row_index" in get_query_plan(spark, result, capsys)
        assert_rows_equal(result, expected)
