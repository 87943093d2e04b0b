"""Tests for incremental daily F1 counts on synthetic requests, with a failure injected at each batch step."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import StreamingQueryException

from ballast.operators.models import LinearModel
from ballast.passengers import FEATURES
from ballast.sources.keyed_table import KeyedTable
from ballast.sources.tables import SCHEMAS
from ballast.streaming.inbox import read_table_stream
from ballast.streaming.outcomes import get_daily_f1_table, track_f1
from tests.support import Stop, assert_rows_equal, table, utc

# Predicts 1 if and only if the encoded sex is 0.
MODEL = LinearModel(
    FEATURES, [1.0] * 9, 1.0, [-2.0 * (name == "sex") for name in FEATURES]
)
BODY = {
    "Pclass": 3,
    "Age": 30.0,
    "SibSp": 0,
    "Parch": 0,
    "Fare": 8.0,
    "Embarked": 0,
    "FamilySize": 1,
    "IsAlone": 1,
}
FIRST, SECOND = utc(2025, 3, 1), utc(2025, 3, 2)
# Request ID -> (timestamp, prediction).
REQUESTS = {1: (FIRST, 1), 2: (FIRST, 1), 3: (FIRST, 0), 4: (SECOND, 1), 5: (FIRST, 1)}


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that processes one batch of (request ID, label, day) outcomes and returns daily F1."""

    def run_batch(outcomes, logged_ids=tuple(REQUESTS)):
        input_dir = str(tmp_path / "inbox")
        output_dir = str(tmp_path / "output")
        outcome_rows = [
            (request_id, label, utc(2025, 3, day))
            for request_id, label, day in outcomes
        ]
        table(spark, SCHEMAS["request_outcomes"], outcome_rows).coalesce(
            1
        ).write.parquet(input_dir, "append")
        request_rows = [
            (n, REQUESTS[n][0], 1, json.dumps(BODY | {"Sex": 1 - REQUESTS[n][1]}))
            for n in logged_ids
        ]
        requests_df = table(spark, SCHEMAS["score_requests"], request_rows).coalesce(1)
        track_f1(
            requests_df,
            read_table_stream(spark, input_dir, "request_outcomes"),
            MODEL,
            output_dir,
        ).awaitTermination()
        return get_daily_f1_table(spark, output_dir).read()

    return run_batch


@pytest.mark.parametrize("stop_after", ["answers", "daily_f1"])
def test_replaying_correction_batch_is_idempotent(deliver, stop_after):
    original_upsert = KeyedTable.upsert
    second_day_row = (SECOND.date(), 1, 1, 0, 0, 1.0)

    def upsert_then_fail(keyed_table, changes_df):
        written_df = original_upsert(keyed_table, changes_df)
        if keyed_table.path.endswith(stop_after) and not written_df.isEmpty():
            raise Stop
        return written_df

    daily_f1_df = deliver([(1, 1, 10), (2, 0, 10), (4, 1, 10)], logged_ids=(1, 2, 3, 4))
    assert_rows_equal(daily_f1_df, [(FIRST.date(), 2, 1, 1, 0, 2 / 3), second_day_row])

    # A correction, a timestamp tie resolved to label 1, a new outcome, a late one, and one for an unlogged request.
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        deliver(
            [(1, 0, 11), (2, 1, 10), (3, 1, 11), (4, 0, 9), (5, 0, 11)],
            logged_ids=(1, 2, 3, 4),
        )

    # On restart, request 5 has been logged. A duplicate of an earlier outcome also arrives.
    assert_rows_equal(
        deliver([(5, 1, 12), (1, 0, 11)]),
        [(FIRST.date(), 4, 2, 1, 1, 2 / 3), second_day_row],
    )


def test_updating_counts_without_stored_labels_raises(spark, tmp_path, deliver):
    daily_table = get_daily_f1_table(spark, str(tmp_path / "output"))
    daily_table.upsert(
        table(spark, daily_table.schema.toDDL(), [(FIRST.date(), 1, 1, 0, 0, 1.0)])
    )
    with pytest.raises(ValueError, match="not the labels"):
        deliver([(1, 0, 11)])
