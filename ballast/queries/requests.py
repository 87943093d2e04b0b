"""Queries over the scoring request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballast.operators import requests as rules
from ballast.passengers import FEATURES, LABEL, MODEL_NAME, FEATURE_SPEC, REQUEST_FIELDS
from ballast.plans import serve
from ballast.queries import inputs
from ballast.sources.workspace import make_unique_path


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged request's validation result, with its typed fields or the names of invalid fields."""
    validated_df = serve.route_requests(
        inputs.load_request_log(spark, data_dir), make_unique_path(spark, "requests")
    )
    return validated_df.select("request_id", "accepted", "errors", *FEATURES)


def request_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected requests by caller and invalid field."""
    return rules.error_report(
        rules.validate_requests(
            inputs.load_request_log(spark, data_dir), REQUEST_FIELDS
        )
    )


def request_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each caller's accepted requests with values that preprocessing could never produce."""
    checks = {
        "n_bad_family": FEATURE_SPEC.contradicted_by("family_size"),
        "n_bad_alone": FEATURE_SPEC.contradicted_by("is_alone"),
        "n_bad_code": FEATURE_SPEC.contradicted_by("sex")
        | FEATURE_SPEC.contradicted_by("embarked"),
    }
    return rules.consistency_report(
        inputs.load_accepted_requests(spark, data_dir), checks
    )


def labeled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted requests joined to their latest reported outcome."""
    labeled_df = inputs.labeled_requests(spark, data_dir)
    return labeled_df.select(
        "request_id", "received_at", *FEATURES, LABEL, "reported_at"
    )


def serve_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Production model's response to every logged request."""
    responses = serve.serve_requests(
        inputs.load_request_log(spark, data_dir),
        inputs.registry(spark, data_dir),
        MODEL_NAME,
        make_unique_path(spark, "answers"),
    )
    return responses.select(
        "request_id", "accepted", "version_no", "prediction", "prediction_label"
    )


def shadow_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shadow-score requests with the latest Staging model and report daily differences from Production."""
    request_log = inputs.load_request_log(spark, data_dir)
    return serve.shadow_requests(
        request_log, inputs.registry(spark, data_dir), MODEL_NAME
    )


def score_requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each accepted request with the model version that was current when it arrived."""
    request_log = inputs.load_request_log(spark, data_dir)
    replayed_df = serve.replay_requests(
        request_log, inputs.registry(spark, data_dir), MODEL_NAME
    )
    return replayed_df.select("request_id", "version_no", "model_dir", "prediction")
