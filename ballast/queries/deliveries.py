"""Queries over delivered passenger files."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from ballast.operators.deliveries import check_headers, infer_column_types
from ballast.passengers import DELIVERY_SCHEMA
from ballast.plans import ingest
from ballast.plans.history import FeatureHistory
from ballast.queries import inputs
from ballast.sources.tables import read_table
from ballast.sources.workspace import make_unique_path
from ballast.streaming.deliveries import update_feature_history
from ballast.streaming.inbox import replay_table


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered line with its parse status and, if valid, its typed fields."""
    lines = ingest.scan_deliveries(
        inputs.load_delivered_files(spark, data_dir), make_unique_path(spark, "lines")
    )
    return lines.select(
        "file_id",
        "line_no",
        "status",
        *(field.column for field in DELIVERY_SCHEMA.fields),
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each file."""
    return infer_column_types(inputs.load_delivered_files(spark, data_dir))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header against the delivery schema and report what the file can be used for."""
    return check_headers(read_table(spark, data_dir, "manifest_files"), DELIVERY_SCHEMA)


def feature_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all labeled deliveries into the training feature table and return the result."""
    output_dir = make_unique_path(spark, "feature-table")
    table = ingest.feature_table(spark, f"{output_dir}/table")
    table.start_with(inputs.load_features(spark, data_dir, "passengers_train"))
    ingest.upsert_deliveries(
        inputs.load_delivered_files(spark, data_dir), table, f"{output_dir}/lines"
    )
    return table.read().drop("delivered_at", "line_no")


def training_data_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of the training features after merging the deliveries incrementally."""
    return _build_merged_history(spark, data_dir).read()


def training_data_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the feature history as of the midpoint between the first and last delivery."""
    midpoint_expr = (
        "(unix_micros(min(delivered_at)) + unix_micros(max(delivered_at))) DIV 2"
    )
    midpoint_micros = (
        read_table(spark, data_dir, "manifest_files")
        .selectExpr(midpoint_expr)
        .first()[0]
        or 0
    )
    as_of = datetime.fromtimestamp(0, timezone.utc) + timedelta(
        microseconds=midpoint_micros
    )
    return _build_merged_history(spark, data_dir).write_as_of(
        as_of, make_unique_path(spark, "features")
    )


def evaluate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's prediction count per file, with AUC and F1 for labeled files."""
    output_dir = make_unique_path(spark, "deliveries")
    model = inputs.saved_models(spark, data_dir).load("logreg_b")
    return ingest.evaluate_deliveries(
        inputs.load_delivered_files(spark, data_dir),
        model,
        f"{output_dir}/predictions",
        f"{output_dir}/metrics",
    )


def _build_merged_history(spark: SparkSession, data_dir: str) -> FeatureHistory:
    history = FeatureHistory(spark, make_unique_path(spark, "history"))
    history.start_with(inputs.load_features(spark, data_dir, "passengers_train"))
    update_feature_history(
        replay_table(spark, data_dir, "manifest_files"), history
    ).awaitTermination()
    return history
