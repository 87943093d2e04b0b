"""Test running aggregates and the as-of join above and below their size thresholds."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from ballast.operators import as_of, running
from ballast.operators.as_of import join_as_of
from ballast.operators.running import running_aggregates
from tests.support import assert_rows_equal, table, utc

SCHEMA = "key STRING, position DOUBLE, n BIGINT, x DOUBLE"


def _rows() -> list[tuple]:
    rng = random.Random(1)
    clustered_positions = [0.5 + i * 1e-15 for i in range(150)]
    positions_by_key = {
        "hot": [*clustered_positions, math.inf, -math.inf, None],
        None: [0.0, 0.5, 9.0],
        "lone": [0.5],
    }
    positions_by_key |= {f"pair {i}": [None, float(i)] for i in range(20)}
    return [
        (key, position, rng.randrange(5), rng.choice([None, rng.random()]))
        for key, positions in positions_by_key.items()
        for position in positions
    ]


@pytest.mark.parametrize(
    ("rows_per_slice", "max_broadcast_groups"),
    [
        pytest.param(1_000, 5, id="small table"),
        pytest.param(160, 5, id="no large group"),
        pytest.param(10, 5, id="one large group"),
        pytest.param(2, 5, id="null is a large group"),
        pytest.param(10, 0, id="too many large groups"),
    ],
)
@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_python_reference(
    spark, monkeypatch, rows_per_slice, max_broadcast_groups, descending
):
    monkeypatch.setattr(running, "ROWS_PER_SLICE", rows_per_slice)
    monkeypatch.setattr(running, "MAX_BROADCAST_GROUPS", max_broadcast_groups)
    rows, expected = _rows(), []
    for key in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == key]
        group_rows.sort(
            key=lambda row: (row[1] is not None, row[1] or 0), reverse=descending
        )
        for i, row in enumerate(group_rows):
            sums = (sum(r[2] for r in frame) for frame in (group_rows[:i], group_rows))
            maxima = (
                max((r[3] for r in frame if r[3] is not None), default=None)
                for frame in (group_rows[:i], group_rows)
            )
            expected.append((*row, *sums, *maxima))

    result_df = running_aggregates(
        table(spark, SCHEMA, rows),
        ["key"],
        "position",
        sums=["n"],
        maxima=["x"],
        descending=descending,
    )
    columns = "key position n x n_before n_overall x_before x_overall".split()
    assert sorted(result_df.columns) == sorted(columns)
    assert_rows_equal(result_df.select(columns), expected, tolerance=0)


def test_skewed_key_with_clustered_values_is_split_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(running, "ROWS_PER_SLICE", 100)
    skewed_df = spark.range(4_000).selectExpr(
        "'hot' AS key", "0.5D + id * 1e-14 AS position", "1L AS n"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result_df = running_aggregates(skewed_df, ["key"], "position", sums=["n"])
        partition_stats = (
            result_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("n_before"))
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(row[1] for row in partition_stats) < 4_000 / 3
    assert max(row[2] for row in partition_stats) == 3_999


@pytest.mark.parametrize("max_broadcast_states", [0, 100])
def test_as_of_join(spark, monkeypatch, max_broadcast_states):
    monkeypatch.setattr(as_of, "MAX_BROADCAST_STATES", max_broadcast_states)
    first_ts = utc(2025, 1, 1)
    second_ts = utc(2025, 2, 1)
    microsecond = timedelta(microseconds=1)
    history_df = table(
        spark,
        "since TIMESTAMP, v INT, note STRING",
        [(first_ts, 9, "a"), (second_ts, 2, None), (second_ts, 1, "c")],
    )
    event_times = [
        first_ts - microsecond,
        first_ts,
        second_ts - microsecond,
        second_ts,
        second_ts,
        utc(2030, 1, 1),
    ]
    events_df = table(spark, "id INT, at TIMESTAMP", enumerate(event_times))
    expected = [
        (0, None, None),
        (1, 9, "a"),
        (2, 9, "a"),
        (3, 2, None),
        (4, 2, None),
        (5, 2, None),
    ]
    assert_rows_equal(
        join_as_of(events_df, "at", history_df, "since", "v").select("id", "v", "note"),
        expected,
    )

    unmatched_df = join_as_of(
        events_df, "at", history_df.limit(0), "since", "v"
    ).select("id", "v")
    assert_rows_equal(unmatched_df, [(event_id, None) for event_id in range(6)])
