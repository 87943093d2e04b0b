"""Streaming metrics for serving traffic and training runs, each stored in a keyed table.

Writes are idempotent: a micro-batch upserts full values for the affected keys, never increments,
so replaying it after a restart has no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from ballast import passengers
from ballast.functions.periods import utc_day, utc_hour
from ballast.operators import drift
from ballast.operators.models import Model
from ballast.operators.requests import (
    get_accepted_requests,
    deduplicate_by_key,
    validate_requests,
)
from ballast.operators.selection import best_runs
from ballast.sources.keyed_table import KeyedTable, by_day
from ballast.streaming.sinks import start_foreach_batch, arrow_batches_by_rows


def get_hourly_metrics_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by :func:`track_hourly_metrics`."""
    schema = (
        "hour_start TIMESTAMP, n_requests BIGINT, n_rejected BIGINT, n_survived BIGINT, "
        "mean_probability DOUBLE"
    )
    return KeyedTable(spark, f"{output_dir}/hourly", schema, ["hour_start"])


def track_hourly_metrics(
    requests: DataFrame, model: Model, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Track distinct requests, rejections, predicted survivors and mean probability by hour received."""
    scored_df = model.score(
        validate_requests(requests, passengers.REQUEST_FIELDS)
    ).select("request_id", "received_at", "accepted", "probability", "prediction")
    hourly_df = (
        deduplicate_by_key(scored_df, ["request_id"])
        .groupBy(utc_hour("received_at").alias("hour_start"))
        .agg(
            count("*").alias("n_requests"),
            count_if(~col("accepted")).alias("n_rejected"),
            count_if(col("prediction") == 1).alias("n_survived"),
            avg("probability").alias("mean_probability"),
        )
    )
    return start_foreach_batch(
        hourly_df,
        get_hourly_metrics_table(requests.sparkSession, output_dir).upsert,
        output_dir,
        every,
    )


def get_drift_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by :func:`monitor_drift`."""
    schema = (
        "request_day DATE, feature STRING, n_new BIGINT, psi DOUBLE, drifted BOOLEAN"
    )
    return KeyedTable(spark, f"{output_dir}/drift", schema, ["request_day", "feature"])


def monitor_drift(
    requests: DataFrame,
    profile: DataFrame,
    output_dir: str,
    every: str | None = None,
    threshold: float = drift.DRIFT_THRESHOLD,
) -> StreamingQuery:
    """Track the PSI of accepted requests against a stored baseline profile, per day and feature.

    The stream counts rows per bin, then recomputes PSI from the stored counts for the days affected
    by each batch. A new baseline has different bins, so it requires a new output directory.
    """
    spark = requests.sparkSession
    # Drop extra columns, which could be arbitrarily large and would be sent to Python with the features.
    projected_df = requests.select("request_id", "received_at", "caller_id", "body")
    accepted_df = get_accepted_requests(projected_df, passengers.REQUEST_FIELDS)
    counts_df = drift.bin_counts(
        accepted_df.withColumn("request_day", utc_day("received_at")),
        passengers.FEATURES,
        drift.get_profile_bin_edges(profile, passengers.CONTINUOUS_FEATURES),
        ["request_day"],
    )
    keys = ["request_day", "feature", "bin"]
    bins_table = KeyedTable(
        spark, f"{output_dir}/bins", counts_df.schema, keys, part=by_day
    )
    drift_table = get_drift_table(spark, output_dir)

    def process_batch(batch_df: DataFrame) -> None:
        affected_bins_df = bins_table.lookup(bins_table.upsert(batch_df))
        drift_table.upsert(
            drift.psi_against_profile(
                affected_bins_df, profile, ["request_day"], threshold
            )
        )

    with arrow_batches_by_rows(spark):
        return start_foreach_batch(counts_df, process_batch, output_dir, every)


def get_best_run_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by :func:`track_best_runs`."""
    schema = "model_name STRING, n_runs BIGINT, run_id STRING, algorithm STRING, val_auc DOUBLE, val_f1 DOUBLE"
    return KeyedTable(spark, f"{output_dir}/best_runs", schema, ["model_name"])


def track_best_runs(
    runs: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Track the best finished run reported so far for each model name."""
    table = get_best_run_table(runs.sparkSession, output_dir)
    return start_foreach_batch(best_runs(runs), table.upsert, output_dir, every)
