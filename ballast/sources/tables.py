"""Schemas and I/O for the workflow's tables, each stored as ``<name>.parquet`` in one data directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ballast.sources import files

_PASSENGER_DETAILS_SCHEMA = (
    "pclass INT, full_name STRING, sex STRING, age DOUBLE, sibsp INT, parch INT, "
    "ticket STRING, fare DOUBLE, cabin STRING, embarked STRING"
)

SCHEMAS = {
    "passengers_train": f"passenger_id BIGINT, survived INT, {_PASSENGER_DETAILS_SCHEMA}",
    "passengers_test": f"passenger_id BIGINT, {_PASSENGER_DETAILS_SCHEMA}",
    "manifest_files": "file_id BIGINT, delivered_at TIMESTAMP, csv_text STRING",
    "score_requests": "request_id BIGINT, received_at TIMESTAMP, caller_id BIGINT, body STRING",
    "request_outcomes": "request_id BIGINT, survived INT, reported_at TIMESTAMP",
    "holdout_scores": (
        "model_name STRING, algorithm STRING, passenger_id BIGINT, pclass INT, sex INT, "
        "survived INT, score DOUBLE, prediction DOUBLE"
    ),
    "training_runs": (
        "run_id STRING, job_id BIGINT, model_name STRING, algorithm STRING, candidate_no INT, "
        "run_status STRING, started_at TIMESTAMP, val_auc DOUBLE, val_f1 DOUBLE, model_dir STRING"
    ),
    "training_splits": "job_id BIGINT, n_train BIGINT, n_valid BIGINT, n_valid_positive BIGINT",
    "model_versions": (
        "model_name STRING, version_no BIGINT, run_id STRING, stage STRING, created_at TIMESTAMP"
    ),
    "saved_models": (
        "model_dir STRING, algorithm STRING, feature_std ARRAY<DOUBLE>, intercept DOUBLE, "
        "coefficients ARRAY<DOUBLE>"
    ),
    "tree_nodes": (
        "model_dir STRING, tree_no BIGINT, node_no BIGINT, feature_no INT, split_at DOUBLE, "
        "left_no BIGINT, right_no BIGINT, leaf_value DOUBLE, tree_weight DOUBLE"
    ),
}

# Text formats would otherwise truncate timestamps to milliseconds.
_MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Spark's minimum file split size is 4 MB. Parsing or scoring a sixteenth of that already
# takes longer than launching another task.
MIN_SPLIT_BYTES = 4 * 1024 * 1024
_COSTLY_TASK_BYTES = MIN_SPLIT_BYTES // 16


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if it is not in ``SCHEMAS``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_spread_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with :func:`read_table` and apply :func:`spread` for expensive per-row work."""
    return spread(read_table(spark, data_dir, name), table_path(data_dir, name))


def spread(rows: DataFrame, path: str) -> DataFrame:
    """Repartition an input too small to give every core a split. Larger inputs are not shuffled."""
    n_bytes = files.size_in_bytes(rows.sparkSession, path)
    n_tasks = estimate_num_tasks(rows.sparkSession, n_bytes)
    n_splits = max(len(rows.inputFiles()), n_bytes // MIN_SPLIT_BYTES)
    return rows.repartition(n_tasks) if n_tasks > max(1, n_splits) else rows


def estimate_num_tasks(spark: SparkSession, n_bytes: int) -> int:
    """Estimate the task count for expensive per-row work on ``n_bytes`` of stored data, at most one per core."""
    return max(
        1, min(spark.sparkContext.defaultParallelism, n_bytes // _COSTLY_TASK_BYTES)
    )


def store(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> DataFrame:
    """Write rows to a directory, overwriting any previous output, and read them back."""
    files.require_safe_to_overwrite(rows.sparkSession, path, rows)
    options = {
        "partitionOverwriteMode": "static",
        "timestampFormat": _MICROSECOND_TIMESTAMP_FORMAT,
    }
    rows.write.save(path, file_format, "overwrite", partition_by, **options)
    return rows.sparkSession.read.load(path, file_format, rows.schema).select(
        *rows.columns
    )


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few records, such as one per fitted model. Missing fields become null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    values_by_column = {
        name: [record.get(name) for record in records] for name in struct_type.names
    }
    return spark.createDataFrame(pa.table(values_by_column), struct_type)
