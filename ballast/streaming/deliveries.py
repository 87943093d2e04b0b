"""Streaming jobs that process passenger lists as they are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ballast import passengers
from ballast.operators.deliveries import (
    DELIVERY_ORDER,
    OK,
    get_latest_valid_lines,
    parse_lines,
)
from ballast.operators.features import featurize
from ballast.operators.models import Model
from ballast.plans.history import FeatureHistory
from ballast.plans.ingest import DELIVERY_COLUMNS
from ballast.sources.keyed_table import KeyedTable, hash_partitioner
from ballast.streaming.sinks import append_batches, start_foreach_batch, read_batches

QUARANTINE = "quarantine"

_VALUE_TYPES = {
    **passengers.FEATURE_SPEC.id_type,
    **passengers.FEATURE_SPEC.feature_types,
    passengers.LABEL: "int",
}


def preprocess(
    files: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each valid line's features to the ``train`` or ``test`` dataset, based on its file's header.

    Invalid lines go to the ``quarantine`` dataset with their raw text and status. The three datasets
    are partitions of one table, so each batch is committed to all of them atomically.
    """
    return append_batches(
        files, _parse_feature_lines, output_dir, every, partition_by="dataset"
    )


def read_features(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the ``train`` and ``test`` rows written by :func:`preprocess`."""
    features_df = _read_lines(spark, output_dir).filter(col("dataset") != QUARANTINE)
    return features_df.select("file_id", "line_no", "dataset", *_VALUE_TYPES)


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the lines quarantined by :func:`preprocess`."""
    quarantined_df = _read_lines(spark, output_dir).filter(col("dataset") == QUARANTINE)
    return quarantined_df.select("file_id", "line_no", "status", "line")


def get_prediction_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of predictions per passenger, including the source delivery of each corrected row."""
    schema = f"{passengers.KEY} BIGINT, probability DOUBLE, prediction INT, {DELIVERY_COLUMNS}"
    return KeyedTable(
        spark,
        f"{output_dir}/predictions",
        schema,
        [passengers.KEY],
        DELIVERY_ORDER,
        hash_partitioner(),
    )


def update_predictions(
    files: DataFrame,
    initial_df: DataFrame,
    model: Model,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert predictions into :func:`get_prediction_table` as unlabeled passengers are added or corrected.

    The table is initialized with the scores of the raw passengers in ``initial_df``. The latest delivery
    for each id takes precedence, so a late-arriving older file never overwrites newer data.
    """
    table = get_prediction_table(files.sparkSession, output_dir)
    table.start_with(model.score(featurize(initial_df, passengers.FEATURE_SPEC)))

    def process_batch(batch_df: DataFrame) -> None:
        changes = get_latest_valid_lines(
            parse_lines(batch_df, passengers.DELIVERY_SCHEMA).filter(~col("has_label")),
            passengers.KEY,
        )
        table.upsert(
            model.score(featurize(changes, passengers.FEATURE_SPEC, DELIVERY_ORDER))
        )

    return start_foreach_batch(files, process_batch, output_dir, every)


def update_feature_history(
    files: DataFrame, history: FeatureHistory, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of files into the training feature history."""
    return start_foreach_batch(files, history.merge, history.path, every)


def _parse_feature_lines(files: DataFrame) -> DataFrame:
    passthrough_columns = [
        passengers.LABEL,
        "file_id",
        "line_no",
        "has_label",
        "status",
        "line",
    ]
    lines = featurize(
        parse_lines(files, passengers.DELIVERY_SCHEMA),
        passengers.FEATURE_SPEC,
        passthrough_columns,
    )
    is_valid = f"status = '{OK}'"
    return lines.selectExpr(
        "file_id",
        "line_no",
        *(f"IF({is_valid}, {name}, NULL) AS {name}" for name in _VALUE_TYPES),
        "status",
        f"IF({is_valid}, NULL, line) AS line",
        f"IF({is_valid}, IF(has_label, 'train', 'test'), '{QUARANTINE}') AS dataset",
    )


def _read_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    values_ddl = ", ".join(f"{name} {dtype}" for name, dtype in _VALUE_TYPES.items())
    schema = f"file_id BIGINT, line_no INT, {values_ddl}, status STRING, line STRING, dataset STRING"
    return read_batches(spark, output_dir, schema)
