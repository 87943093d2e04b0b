"""Drift queries that compare new passengers, served requests and other measurements with their baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit

from ballast.functions.periods import utc_day, utc_week
from ballast.operators import drift
from ballast.operators.deliveries import OK, parse_lines
from ballast.passengers import (
    CONTINUOUS_FEATURES,
    DELIVERY_SCHEMA,
    FEATURES,
    FEATURE_SPEC,
)
from ballast.plans.drift import (
    detect_drift,
    detect_drift_in_statistics,
    write_baseline_profile,
    write_feature_statistics,
)
from ballast.queries import inputs
from ballast.sources.tables import read_table
from ballast.sources.workspace import make_unique_path

# Cutoff in local time: earlier events form the baseline for events at or after it.
NEW_EVENTS_FROM = "2024-01-16 00:00:00"


def drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI and KS for each feature between the training and test sets."""
    return detect_drift(
        *(read_table(spark, data_dir, table) for table in inputs.DATASETS.values())
    )


def baseline_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the baseline profile of the training features, one row per bin."""
    train_df = read_table(spark, data_dir, "passengers_train")
    return write_baseline_profile(train_df, make_unique_path(spark, "baseline")).drop(
        "edge", "bin"
    )


def drift_from_stored_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI per day and feature from stored statistics of the baseline and the deliveries."""
    stats_dir = make_unique_path(spark, "statistics")
    write_baseline_profile(
        read_table(spark, data_dir, "passengers_train"), f"{stats_dir}/baseline"
    )
    valid_lines = parse_lines(
        inputs.load_delivered_files(spark, data_dir), DELIVERY_SCHEMA
    ).filter(col("status") == OK)
    write_feature_statistics(
        valid_lines.withColumn("delivery_day", utc_day("delivered_at")),
        f"{stats_dir}/new",
        ["delivery_day"],
    )
    return detect_drift_in_statistics(
        spark, f"{stats_dir}/baseline", f"{stats_dir}/new"
    )


def drift_raw_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare histograms of the raw training and test columns, before imputation and encoding can mask drift."""
    train_df, test_df = (
        read_table(spark, data_dir, table) for table in inputs.DATASETS.values()
    )
    discrete_cols = [
        name for name in FEATURE_SPEC.source_types if name not in CONTINUOUS_FEATURES
    ]
    return drift.compare_histograms(
        train_df, test_df, CONTINUOUS_FEATURES, discrete_cols
    )


def drift_ks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate KS statistic between requests and training data, per week and feature."""
    requests = inputs.load_accepted_requests(spark, data_dir).withColumn(
        "week_start", utc_week("received_at")
    )
    return drift.approx_ks_by_group(
        _load_baseline(spark, data_dir), requests, FEATURES, ["week_start"]
    )


def drift_by_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact KS statistic between requests and training data, per caller and feature."""
    requests = inputs.load_accepted_requests(spark, data_dir)
    return drift.ks_by_group(
        _load_baseline(spark, data_dir), requests, FEATURES, ["caller_id"]
    )


def prediction_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily drift in predicted probabilities between requests and training data."""
    model = inputs.saved_models(spark, data_dir).load("logreg_b")
    requests = inputs.load_accepted_requests(spark, data_dir).withColumn(
        "request_day", utc_day("received_at")
    )
    return drift.probability_drift(
        model.score(_load_baseline(spark, data_dir)),
        model.score(requests),
        ["request_day"],
    )


def drift_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI and KS of event values between two periods, per event type."""
    events = read_table(spark, data_dir, "events").filter(col("ts").isNotNull())
    is_new = col("ts") >= lit(NEW_EVENTS_FROM).cast(events.schema["ts"].dataType)
    drift_df = drift.compare_measurements(
        events.withColumn("is_new", is_new), "event_type", lit(True)
    )
    exceeds_threshold = greatest("psi", "ks") > drift.DRIFT_THRESHOLD
    return drift_df.withColumn("drifted", coalesce(exceeds_threshold, lit(False)))


def _load_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_features(spark, data_dir, "passengers_train")
