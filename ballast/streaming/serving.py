"""Streaming jobs that score requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ballast import passengers
from ballast.operators.models import Model
from ballast.operators.requests import (
    score_requests,
    deduplicate_by_key,
    validate_requests,
)
from ballast.plans.serve import RESPONSE_SCHEMA, build_responses
from ballast.sources.registry import RegistrySnapshot, Release
from ballast.streaming.sinks import append_to_parquet, get_data_path

_DEDUPLICATED_RESPONSE_SCHEMA = "request_id BIGINT, caller_id BIGINT, received_at TIMESTAMP, prediction INT, prediction_label STRING"


def serve(
    requests: DataFrame,
    registry: RegistrySnapshot,
    model_name: str,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run :func:`serve_release` with the Production version of ``model_name``, failing fast if there is none."""
    return serve_release(requests, registry.production(model_name), output_dir, every)


def serve_release(
    requests: DataFrame, release: Release, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append a response for every request; rejected ones go to a separate partition with their invalid fields.

    The query is stateless and uses the model it started with. To roll out another model, stop the
    query and restart it with the same output directory: it resumes from the first unprocessed request.
    """
    return append_to_parquet(
        build_responses(requests, release), output_dir, every, partition_by="accepted"
    )


def read_responses(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the responses written by :func:`serve` and :func:`serve_release`."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(get_data_path(output_dir))


def serve_deduplicated(
    requests: DataFrame, model: Model, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append one response per accepted ``request_id``, dropping duplicates no matter how late they arrive."""
    accepted_df = validate_requests(requests, passengers.REQUEST_FIELDS).filter(
        "accepted"
    )
    responses_df = score_requests(accepted_df, model, passengers.CLASS_NAMES).select(
        "request_id", "caller_id", "received_at", "prediction", "prediction_label"
    )
    return append_to_parquet(
        deduplicate_by_key(responses_df, ["request_id"]), output_dir, every
    )


def read_deduplicated_responses(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the responses written by :func:`serve_deduplicated`."""
    return spark.read.schema(_DEDUPLICATED_RESPONSE_SCHEMA).parquet(
        get_data_path(output_dir)
    )
