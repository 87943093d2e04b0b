"""Test that streaming results are unaffected by restarts between deliveries and by replayed micro-batches."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ballast.passengers import FEATURES, MODEL_NAME
from ballast.plans.drift import write_baseline_profile
from ballast.sources import keyed_table
from ballast.sources.model_store import ModelNotFoundError, ModelStore
from ballast.sources.registry import RegistrySnapshot
from ballast.sources.tables import SCHEMAS, read_table, table_path
from ballast.streaming import deliveries, inbox, monitoring, outcomes, serving
from ballast.streaming.inbox import replay_table, read_table_stream, read_csv_stream
from tests.awkward_tables import HEADER, make_request_body
from tests.support import assert_matches_sql, assert_rows_equal, table, utc


class IncrementalDeliveryHarness:
    """Deliver tables in two random halves, running a job after each and simulating a crash in between."""

    def __init__(self, spark, data_dir: str, folder: Path) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.output_dir = str(folder / "output")

    def run(self, start, *table_names: str) -> None:
        for part in (0, 1):
            streams = [self._deliver(table_name, part) for table_name in table_names]
            start(*streams).awaitTermination()
            if part == 0:
                self._forget_last_commit()

    def _deliver(self, table_name: str, part: int):
        arrow_table = pq.read_table(table_path(self.data_dir, table_name))
        shuffled_indices = random.Random(table_name).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        input_dir = self.folder / table_name
        input_dir.mkdir(exist_ok=True)
        pq.write_table(
            arrow_table.take(shuffled_indices[part::2]), input_dir / f"{part}.parquet"
        )
        return read_table_stream(self.spark, str(input_dir), table_name)

    def _forget_last_commit(self) -> None:
        """Clear the checkpoint commit log so a restart replays a batch whose output is already written."""
        for path in Path(self.output_dir, "progress", "commits").iterdir():
            path.unlink()

    def check(self, result_df, query_name: str) -> None:
        assert_matches_sql(result_df, self.data_dir, query_name)


@pytest.fixture
def arrivals(spark, awkward_dir, tmp_path, monkeypatch):
    # Lower the limits so the tables are compacted during the test and span several partitions.
    monkeypatch.setattr(keyed_table, "MAX_PENDING_COMMITS", 2)
    monkeypatch.setattr(keyed_table, "IDS_PER_RUN", 128)
    return IncrementalDeliveryHarness(spark, awkward_dir, tmp_path)


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    return ModelStore(spark, FEATURES, awkward_dir).load("logreg_b")


@pytest.fixture
def odd_requests(spark, tmp_path):
    """Stream synthetic requests with duplicate or null IDs, missing callers or timestamps, and malformed bodies."""
    received_at = utc(2025, 3, 3, 9, 30)
    rows = [
        *[(1, received_at, 7, make_request_body())] * 2,
        *[(None, received_at, None, make_request_body(Sex=True, Age="30"))] * 2,
        (2, received_at, 7, make_request_body(Pclass=1)),
        (2, utc(2025, 3, 4, 10), 8, make_request_body(Pclass=3)),
        *(
            (3 + i, received_at, 7, body)
            for i, body in enumerate(
                [None, "", "{}", "[]", make_request_body(Pclass=2.5)]
            )
        ),
        (8, None, 7, make_request_body()),
    ]
    table(spark, SCHEMAS["score_requests"], rows).coalesce(1).write.parquet(
        str(tmp_path / "odd")
    )
    return read_table_stream(spark, str(tmp_path / "odd"), "score_requests")


def test_serving(spark, arrivals):
    registry = RegistrySnapshot.from_tables(spark, arrivals.data_dir, FEATURES)
    arrivals.run(
        lambda df: serving.serve(df, registry, MODEL_NAME, arrivals.output_dir),
        "score_requests",
    )
    responses_df = serving.read_responses(spark, arrivals.output_dir)
    arrivals.check(
        responses_df.select(
            "request_id",
            "received_at",
            "accepted",
            "version_no",
            "prediction",
            "prediction_label",
        ),
        "serve_stream_job",
    )
    assert responses_df.filter("accepted = (errors IS NOT NULL)").isEmpty()


def test_serving_fails_at_startup_without_champion_model(spark, arrivals):
    registry = RegistrySnapshot.from_tables(spark, arrivals.data_dir, FEATURES)
    with pytest.raises(ModelNotFoundError):
        arrivals.run(
            lambda df: serving.serve(df, registry, "name_0", arrivals.output_dir),
            "score_requests",
        )


def test_deduplicated_serving(spark, arrivals, model):
    arrivals.run(
        lambda df: serving.serve_deduplicated(df, model, arrivals.output_dir),
        "score_requests",
    )
    arrivals.check(
        serving.read_deduplicated_responses(spark, arrivals.output_dir),
        "stream_score_once",
    )


def test_preprocessing(spark, arrivals):
    arrivals.run(
        lambda df: deliveries.preprocess(df, arrivals.output_dir), "manifest_files"
    )
    arrivals.check(
        deliveries.read_features(spark, arrivals.output_dir),
        "stream_preprocess_deliveries",
    )
    statuses_df = (
        deliveries.read_quarantine(spark, arrivals.output_dir)
        .filter("line != ''")
        .select("status")
    )
    assert_rows_equal(
        statuses_df.distinct(), [("bad_header",), ("bad_shape",), ("bad_value",)]
    )


def test_prediction_upserts(spark, arrivals, model):
    initial_df = read_table(spark, arrivals.data_dir, "passengers_test")
    arrivals.run(
        lambda df: deliveries.update_predictions(
            df, initial_df, model, arrivals.output_dir
        ),
        "manifest_files",
    )
    predictions_df = deliveries.get_prediction_table(spark, arrivals.output_dir).read()
    arrivals.check(
        predictions_df.drop("delivered_at", "line_no"), "stream_prediction_upsert"
    )


def test_hourly_metrics(spark, arrivals, model):
    arrivals.run(
        lambda df: monitoring.track_hourly_metrics(df, model, arrivals.output_dir),
        "score_requests",
    )
    arrivals.check(
        monitoring.get_hourly_metrics_table(spark, arrivals.output_dir).read(),
        "stream_serving_stats",
    )


def test_hourly_metrics_deduplicate_ids_and_reject_malformed_bodies(
    spark, odd_requests, model, tmp_path
):
    monitoring.track_hourly_metrics(
        odd_requests, model, str(tmp_path)
    ).awaitTermination()
    hourly_df = monitoring.get_hourly_metrics_table(spark, str(tmp_path)).read()
    assert_rows_equal(
        hourly_df.selectExpr("hour(hour_start)", "n_requests", "n_rejected"),
        [(9, 8, 5), (None, 1, 0)],
    )


def test_daily_drift(spark, arrivals, tmp_path):
    profile = write_baseline_profile(
        read_table(spark, arrivals.data_dir, "passengers_train"),
        str(tmp_path / "baseline"),
    )
    arrivals.run(
        lambda df: monitoring.monitor_drift(df, profile, arrivals.output_dir),
        "score_requests",
    )
    arrivals.check(
        monitoring.get_drift_table(spark, arrivals.output_dir).read(),
        "stream_drift_daily",
    )


@pytest.fixture(scope="module")
def small_profile(spark, small_dir, tmp_path_factory):
    return write_baseline_profile(
        read_table(spark, small_dir, "passengers_train"),
        str(tmp_path_factory.mktemp("baseline")),
    )


def test_daily_drift_deduplicates_accepted_requests_by_id(
    spark, odd_requests, small_profile, tmp_path
):
    monitoring.monitor_drift(
        odd_requests, small_profile, str(tmp_path)
    ).awaitTermination()
    drift_df = monitoring.get_drift_table(spark, str(tmp_path)).read()
    # When two different rows share an ID, deduplication may keep either one.
    assert_rows_equal(
        drift_df.groupBy("feature").sum("n_new"), [(name, 3) for name in FEATURES]
    )


def test_daily_drift_sends_only_numeric_columns_to_python_without_arrow_byte_limit(
    spark, odd_requests, small_profile, tmp_path, monkeypatch, capsys
):
    byte_limits = []
    original_upsert = keyed_table.KeyedTable.upsert

    def record_byte_limit_and_upsert(self, changes):
        byte_limits.append(
            changes.sparkSession.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        )
        return original_upsert(self, changes)

    monkeypatch.setattr(keyed_table.KeyedTable, "upsert", record_byte_limit_and_upsert)
    conf_before = spark.conf.getAll
    query = monitoring.monitor_drift(
        odd_requests.selectExpr("*", "body AS note"), small_profile, str(tmp_path)
    )
    assert spark.conf.getAll == conf_before
    query.awaitTermination()
    query.explain()
    (arrow_plan_node,) = (
        line for line in capsys.readouterr().out.splitlines() if "MapInArrow" in line
    )
    assert not any(name in arrow_plan_node for name in ("note", "body"))
    assert byte_limits[0] == str(2**31 - 1)


def test_best_runs(spark, arrivals):
    arrivals.run(
        lambda df: monitoring.track_best_runs(df, arrivals.output_dir), "training_runs"
    )
    arrivals.check(
        monitoring.get_best_run_table(spark, arrivals.output_dir).read(),
        "stream_best_run",
    )


def test_join_with_outcomes(spark, arrivals, model):
    def start_query(requests_df, outcomes_df):
        return outcomes.join_with_outcomes(
            requests_df, outcomes_df, model, arrivals.output_dir
        )

    arrivals.run(start_query, "score_requests", "request_outcomes")
    arrivals.check(
        outcomes.read_joined_outcomes(spark, arrivals.output_dir), "stream_outcome_join"
    )


def test_live_f1(spark, arrivals, model):
    requests_df = read_table(spark, arrivals.data_dir, "score_requests")
    arrivals.run(
        lambda outcomes_df: outcomes.track_f1(
            requests_df, outcomes_df, model, arrivals.output_dir
        ),
        "request_outcomes",
    )
    arrivals.check(
        outcomes.get_daily_f1_table(spark, arrivals.output_dir).read(), "stream_live_f1"
    )


def test_running_stream_ingests_new_csv_files(spark, tmp_path):
    input_dir = tmp_path / "folder"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    query = deliveries.preprocess(
        read_csv_stream(spark, str(input_dir)), output_dir, every="1 second"
    )
    try:
        for passenger_id in (1, 2):
            # Write a synthetic passenger, then rename atomically so the stream never reads a partial file.
            (tmp_path / "list.csv").write_text(
                f"{HEADER}\n{passenger_id},1,3,N,male,30,0,0,T,8.5,,S\n"
            )
            (tmp_path / "list.csv").rename(input_dir / f"{passenger_id}.csv")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        deliveries.read_features(spark, output_dir).select("dataset", "passenger_id"),
        [("train", 1), ("train", 2)],
    )


def test_replay_runs_multiple_batches_and_preserves_session_conf(
    spark, small_dir, tmp_path
):
    conf_before = spark.conf.getAll
    query = monitoring.track_best_runs(
        replay_table(spark, small_dir, "training_runs"), str(tmp_path)
    )
    query.awaitTermination()
    assert (
        len([progress for progress in query.recentProgress if progress.numInputRows])
        == 3
    )
    assert spark.conf.getAll == conf_before


def test_replay_limits_files_per_batch(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(inbox, "FILES_PER_BATCH", 2)
    runs_df = read_table(spark, small_dir, "training_runs")
    runs_df.repartition(9).write.parquet(table_path(str(tmp_path), "training_runs"))
    query = monitoring.track_best_runs(
        replay_table(spark, str(tmp_path), "training_runs"), str(tmp_path / "output")
    )
    query.awaitTermination()
    assert (
        len([progress for progress in query.recentProgress if progress.numInputRows])
        == 5
    )
