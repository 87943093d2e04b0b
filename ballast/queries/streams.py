"""Streaming jobs backfilled from stored tables. Each runs to completion and returns its output."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ballast.passengers import MODEL_NAME
from ballast.plans.drift import write_baseline_profile
from ballast.queries import inputs
from ballast.sources.registry import Release
from ballast.sources.tables import read_table
from ballast.sources.workspace import make_unique_path
from ballast.streaming import deliveries, monitoring, outcomes, serving
from ballast.streaming.inbox import replay_table, read_table_stream

SERVED_MODEL = "logreg_b"
# Requests at or after this timestamp arrive after the scoring stream restarts with a new model.
ROLLOUT_AT = datetime(2025, 3, 17, tzinfo=timezone.utc)


def serve_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Production model's response to every streamed request."""
    output_dir = make_unique_path(spark, "serving")
    requests = replay_table(spark, data_dir, "score_requests")
    serving.serve(
        requests, inputs.registry(spark, data_dir), MODEL_NAME, output_dir
    ).awaitTermination()
    return serving.read_responses(spark, output_dir).select(
        "request_id",
        "received_at",
        "accepted",
        "version_no",
        "prediction",
        "prediction_label",
    )


def stream_score_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the request stream and return one response per accepted request."""
    output_dir = make_unique_path(spark, "serving-once")
    model = inputs.saved_models(spark, data_dir).load(SERVED_MODEL)
    serving.serve_deduplicated(
        replay_table(spark, data_dir, "score_requests"), model, output_dir
    ).awaitTermination()
    return serving.read_deduplicated_responses(spark, output_dir)


def stream_restart_new_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses from a stream that is stopped and resumed with a different model."""
    output_dir, input_dir = (
        make_unique_path(spark, prefix) for prefix in ("rollout", "inbox")
    )
    request_log = inputs.load_request_log(spark, data_dir)
    before_rollout = col("received_at") < ROLLOUT_AT
    for model_dir, time_filter in (
        ("logreg_a", before_rollout),
        ("boosted_a", ~before_rollout),
    ):
        request_log.filter(time_filter).write.parquet(input_dir, mode="append")
        release = Release(
            None, model_dir, inputs.saved_models(spark, data_dir).load(model_dir)
        )
        serving.serve_release(
            read_table_stream(spark, input_dir, "score_requests"), release, output_dir
        ).awaitTermination()
    return serving.read_responses(spark, output_dir).select(
        "request_id", "model_dir", "accepted", "prediction"
    )


def stream_preprocess_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the delivered files and return the features of all valid records."""
    output_dir = make_unique_path(spark, "delivered-features")
    deliveries.preprocess(
        replay_table(spark, data_dir, "manifest_files"), output_dir
    ).awaitTermination()
    return deliveries.read_features(spark, output_dir)


def stream_prediction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all unlabeled deliveries, upsert them into the test predictions and return the table."""
    output_dir = make_unique_path(spark, "predictions")
    deliveries.update_predictions(
        replay_table(spark, data_dir, "manifest_files"),
        read_table(spark, data_dir, "passengers_test"),
        inputs.saved_models(spark, data_dir).load(SERVED_MODEL),
        output_dir,
    ).awaitTermination()
    return (
        deliveries.get_prediction_table(spark, output_dir)
        .read()
        .drop("delivered_at", "line_no")
    )


def stream_serving_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counts of requests, rejections and predicted survivors."""
    output_dir = make_unique_path(spark, "serving-stats")
    model = inputs.saved_models(spark, data_dir).load(SERVED_MODEL)
    monitoring.track_hourly_metrics(
        replay_table(spark, data_dir, "score_requests"), model, output_dir
    ).awaitTermination()
    return monitoring.get_hourly_metrics_table(spark, output_dir).read()


def stream_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily PSI of each request feature against the stored training baseline."""
    output_dir = make_unique_path(spark, "daily-drift")
    profile = write_baseline_profile(
        read_table(spark, data_dir, "passengers_train"), f"{output_dir}/baseline"
    )
    monitoring.monitor_drift(
        replay_table(spark, data_dir, "score_requests"), profile, output_dir
    ).awaitTermination()
    return monitoring.get_drift_table(spark, output_dir).read()


def stream_outcome_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction to the labels reported within seven days of its request."""
    output_dir = make_unique_path(spark, "outcome-pairs")
    outcomes.join_with_outcomes(
        replay_table(spark, data_dir, "score_requests"),
        replay_table(spark, data_dir, "request_outcomes"),
        inputs.saved_models(spark, data_dir).load(SERVED_MODEL),
        output_dir,
    ).awaitTermination()
    return outcomes.read_joined_outcomes(spark, output_dir)


def stream_live_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's daily confusion matrix and F1 after applying all outcomes and corrections."""
    output_dir = make_unique_path(spark, "live-f1")
    outcomes.track_f1(
        inputs.load_request_log(spark, data_dir),
        replay_table(spark, data_dir, "request_outcomes"),
        inputs.saved_models(spark, data_dir).load(SERVED_MODEL),
        output_dir,
    ).awaitTermination()
    return outcomes.get_daily_f1_table(spark, output_dir).read()


def stream_best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best run for each model name after streaming all training runs."""
    output_dir = make_unique_path(spark, "best-runs")
    monitoring.track_best_runs(
        replay_table(spark, data_dir, "training_runs"), output_dir
    ).awaitTermination()
    return monitoring.get_best_run_table(spark, output_dir).read()
