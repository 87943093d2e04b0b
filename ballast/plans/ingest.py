"""Parse delivered passenger files, upsert them into the feature table and score them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ballast import passengers
from ballast.operators.deliveries import (
    DELIVERY_ORDER,
    OK,
    DeliverySchema,
    get_latest_valid_lines,
    parse_lines,
)
from ballast.operators.features import Recipe, featurize
from ballast.operators.metrics import auc_and_f1
from ballast.operators.models import SCORE_COLUMNS, Model
from ballast.sources.keyed_table import KeyedTable
from ballast.sources.tables import store

DELIVERY_COLUMNS = "delivered_at TIMESTAMP, file_id BIGINT, line_no INT"
NO_ID = "no_id"


def scan_deliveries(
    files: DataFrame,
    output_dir: str,
    delivery_schema: DeliverySchema = passengers.DELIVERY_SCHEMA,
) -> DataFrame:
    """Parse the files, write their lines partitioned by status, and return all written rows.

    Valid lines are stored as typed rows under ``status=ok``. The other partitions keep the raw text.
    """
    return _write_by_status(parse_lines(files, delivery_schema), output_dir)


def feature_table(
    spark: SparkSession,
    path: str,
    delivery_schema: DeliverySchema = passengers.DELIVERY_SCHEMA,
    spec: Recipe = passengers.FEATURE_SPEC,
) -> KeyedTable:
    """Return the training feature table, keyed by id, with the source delivery of each upserted row."""
    column_types = {**spec.id_type, **spec.feature_types, delivery_schema.label: "int"}
    schema = ", ".join(
        [*(f"{name} {dtype}" for name, dtype in column_types.items()), DELIVERY_COLUMNS]
    )
    return KeyedTable(spark, path, schema, [delivery_schema.key], DELIVERY_ORDER)


def upsert_deliveries(
    files: DataFrame,
    table: KeyedTable,
    lines_dir: str,
    delivery_schema: DeliverySchema = passengers.DELIVERY_SCHEMA,
    spec: Recipe = passengers.FEATURE_SPEC,
) -> None:
    """Upsert the latest valid line per id from labeled files into a :func:`feature_table`.

    Parsed lines are written to ``lines_dir``, partitioned by status, which quarantines invalid lines
    and those without an id (``no_id``). The upsert is idempotent, and files may be applied in any
    order or in several batches.
    """
    updates = get_latest_valid_lines(
        scan_keyed_deliveries(files, lines_dir, delivery_schema).filter("has_label"),
        delivery_schema.key,
    )
    table.upsert(
        featurize(updates, spec, keep=[delivery_schema.label, *DELIVERY_ORDER])
    )


def scan_keyed_deliveries(
    files: DataFrame,
    lines_dir: str,
    delivery_schema: DeliverySchema = passengers.DELIVERY_SCHEMA,
) -> DataFrame:
    """Like :func:`scan_deliveries`, but assign the status ``no_id`` to valid lines with a null id."""
    is_missing_id = (col("status") == OK) & col(delivery_schema.key).isNull()
    status = when(is_missing_id, NO_ID).otherwise(col("status"))
    return _write_by_status(
        parse_lines(files, delivery_schema).withColumn("status", status), lines_dir
    )


def evaluate_deliveries(
    files: DataFrame,
    model: Model,
    predictions_dir: str,
    metrics_dir: str,
    delivery_schema: DeliverySchema = passengers.DELIVERY_SCHEMA,
    spec: Recipe = passengers.FEATURE_SPEC,
) -> DataFrame:
    """Export a prediction for every valid line, then write per-file metrics as JSON and return them.

    ``test_auc`` and ``test_f1`` are null for a file without a label column.
    """
    passthrough_cols = ["file_id", "line_no", "has_label", delivery_schema.label]
    features_df = featurize(
        parse_lines(files, delivery_schema).filter(col("status") == OK),
        spec,
        passthrough_cols,
    )
    predictions = store(
        model.score(features_df).select(
            delivery_schema.key, *passthrough_cols, *SCORE_COLUMNS
        ),
        predictions_dir,
    )
    # Unlabeled lines are only counted, so null their scores to collapse them into one group before ranking.
    masked_df = predictions.withColumn(
        "raw_score", when(col("has_label"), col("raw_score"))
    )
    metrics = auc_and_f1(
        masked_df, ["file_id", "has_label"], delivery_schema.label
    ).select(
        "file_id",
        "has_label",
        col("n_rows").alias("n_predictions"),
        col("auc").alias("test_auc"),
        when(col("has_label"), col("f1")).alias("test_f1"),
    )
    return store(metrics, metrics_dir, "json")


def _write_by_status(lines: DataFrame, path: str) -> DataFrame:
    line_if_invalid = when(col("status") != OK, col("line"))
    return store(lines.withColumn("line", line_if_invalid), path, partition_by="status")
