from __future__ import annotations

import hashlib
import math
from collections import Counter

from ballast.operators.split import split_examples
from ballast.queries.preparation import random_split
from ballast.sources.tables import read_table
from tests.support import assert_rows_equal, collect_sorted_rows, table

SCHEMA = "id BIGINT, x DOUBLE, label INT"


def test_split_assignment_depends_only_on_key(spark):
    def get_expected_split(key: int) -> str:
        digest = hashlib.md5(f"42:{key}".encode()).hexdigest()
        return "train" if int(digest[:8], 16) % 10000 < 8000 else "valid"

    keys = [*range(-50, 200), 7, 7, 2**63 - 1]
    df = table(spark, SCHEMA, [(key, 1.0, 0) for key in keys]).repartition(5)
    assert_rows_equal(
        split_examples(df, ["x"], "id").select("id", "side"),
        [(key, get_expected_split(key)) for key in keys],
    )


def test_rows_with_invalid_key_feature_or_label_are_excluded(spark):
    rows = [
        (None, 1.0, 1),
        (1, math.inf, 1),
        (1, math.nan, 1),
        (1, None, 1),
        (1, 1.0, None),
        (1, 1.0, 2),
    ]
    splits_df = split_examples(table(spark, SCHEMA, rows), ["x"], "id").select("side")
    assert set(collect_sorted_rows(splits_df)) == {("excluded",)}


def test_duplicate_rows_are_assigned_independently_without_key(spark):
    splits_df = split_examples(
        table(spark, SCHEMA, [(None, 1.0, 1)] * 2500), ["x"], None
    ).select("side")
    assert abs(Counter(collect_sorted_rows(splits_df))["valid",] - 500) <= 100


def test_random_split_is_complete_deterministic_and_proportional(spark, medium_dir):
    rows = collect_sorted_rows(random_split(spark, medium_dir))
    passengers_df = read_table(spark, medium_dir, "passengers_train").select(
        "passenger_id", "survived", "pclass"
    )
    assert [row[:3] for row in rows] == collect_sorted_rows(passengers_df)
    assert rows == collect_sorted_rows(random_split(spark, medium_dir))

    groups = [rows, rows[: len(rows) // 2]]
    groups += [
        [row for row in rows if row[i] == value]
        for i in (1, 2)
        for value in {row[i] for row in rows}
    ]
    for group in groups:
        assert abs(
            sum(row[3] == "valid" for row in group) - 0.2 * len(group)
        ) <= 2 * math.sqrt(len(group))
