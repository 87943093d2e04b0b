"""Score a request log with models from the registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from ballast import passengers
from ballast.functions.periods import utc_day
from ballast.operators import promotion
from ballast.operators.as_of import join_as_of
from ballast.operators.records import Field
from ballast.operators.requests import (
    get_accepted_requests,
    score_requests,
    compare_predictions,
    validate_requests,
)
from ballast.sources.registry import RegistrySnapshot, Release
from ballast.sources.tables import create_local_df, store

RESPONSE_SCHEMA = (
    "request_id BIGINT, received_at TIMESTAMP, version_no BIGINT, model_dir STRING, prediction INT, "
    "prediction_label STRING, errors STRING, body STRING, accepted BOOLEAN"
)
_SHADOW_REPORT_SCHEMA = (
    "request_day DATE, n_requests BIGINT, n_production_positive BIGINT, n_staging_positive BIGINT, "
    "n_disagree BIGINT, mean_gap DOUBLE"
)


def build_responses(
    requests: DataFrame,
    release: Release,
    fields: Sequence[Field] = passengers.REQUEST_FIELDS,
    class_names: Sequence[str] = passengers.CLASS_NAMES,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return one :data:`RESPONSE_SCHEMA` row per request: a prediction, or ``errors`` and ``body`` if rejected.

    ``also`` lists extra columns to include: typed request fields or ``probability``.
    """
    scored_df = score_requests(
        validate_requests(requests, fields), release.model, class_names
    )
    return scored_df.select(
        "request_id",
        "received_at",
        lit(release.version_no).cast("long").alias("version_no"),
        lit(release.model_dir).alias("model_dir"),
        *also,
        "prediction",
        "prediction_label",
        *(when(~col("accepted"), col(name)).alias(name) for name in ("errors", "body")),
        "accepted",
    )


def serve_requests(
    requests: DataFrame,
    registry: RegistrySnapshot,
    model_name: str,
    output_dir: str,
    also: Sequence[str] = (),
) -> DataFrame:
    """Score the requests with the Production model, then write and return the responses.

    Responses are written as JSON in one pass, with predictions in the ``accepted=true`` partition and
    rejected requests in ``accepted=false``. Nothing is written if there is no saved Production model.
    """
    responses = build_responses(requests, registry.production(model_name), also=also)
    return store(responses, output_dir, "json", partition_by="accepted")


def route_requests(
    requests: DataFrame,
    output_dir: str,
    fields: Sequence[Field] = passengers.REQUEST_FIELDS,
) -> DataFrame:
    """Write accepted requests as typed rows, and quarantine rejected ones with ``body`` and ``errors``.

    The ``accepted=true`` and ``accepted=false`` partitions are written in one pass.
    """
    validated_df = validate_requests(requests, fields)
    output_df = validated_df.withColumn("body", when(~col("accepted"), col("body")))
    return store(output_df, output_dir, partition_by="accepted")


def shadow_requests(
    requests: DataFrame,
    registry: RegistrySnapshot,
    model_name: str,
    fields: Sequence[Field] = passengers.REQUEST_FIELDS,
) -> DataFrame:
    """Compare the latest Staging model's predictions with the Production model's, per day.

    Returns an empty DataFrame if either model is missing.
    """
    model_dirs = [
        registry.newest(model_name, stage)[1]
        for stage in (promotion.PRODUCTION, promotion.STAGING)
    ]
    models = registry.models.find(model_dirs)
    if not all(model_dir in models for model_dir in model_dirs):
        return create_local_df(requests.sparkSession, [], _SHADOW_REPORT_SCHEMA)
    accepted_df = get_accepted_requests(requests, fields).withColumn(
        "request_day", utc_day("received_at")
    )
    return compare_predictions(
        accepted_df,
        *(models[model_dir] for model_dir in model_dirs),
        by=["request_day"],
    )


def replay_requests(
    requests: DataFrame,
    registry: RegistrySnapshot,
    model_name: str,
    fields: Sequence[Field] = passengers.REQUEST_FIELDS,
) -> DataFrame:
    """Score each accepted request with the latest version released as of its arrival time.

    Released versions are those currently in Production or Archived. A request is retained with
    nulls if its version, that version's run or the run's saved model is missing.
    """
    is_released = col("stage").isin(promotion.PRODUCTION, promotion.ARCHIVED)
    released_versions = promotion.join_run_details(
        registry.versions_of(model_name).filter(is_released), registry.runs
    )
    release_history = released_versions.select("created_at", "version_no", "model_dir")
    matched_df = join_as_of(
        get_accepted_requests(requests, fields),
        "received_at",
        release_history,
        "created_at",
        "version_no",
    )
    return registry.models.score_with_named(matched_df)
