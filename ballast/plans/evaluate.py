"""Score a feature table with a saved model and export the predictions and metrics."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from ballast import passengers
from ballast.operators.columns import (
    LABEL,
    get_existing_columns,
    restore_column_names,
    rename_label_column,
)
from ballast.operators.features import Recipe
from ballast.operators.metrics import auc_and_f1
from ballast.operators.models import SCORE_COLUMNS, format_probability_vector
from ballast.plans.preprocess import read_feature_table
from ballast.sources import files
from ballast.sources.csv_folders import column_names, read_csv, write_csv
from ballast.sources.model_store import ModelStore
from ballast.sources.tables import create_local_df, spread
from ballast.sources.workspace import materialize

DEFAULT_EXPERIMENT = "evaluation"
RUN_NAME = "EVALUATE_ON_TEST_DATA"

_RUNS_SCHEMA = (
    "experiment STRING, model_dir STRING, run_id STRING, run_name STRING, finished_at TIMESTAMP, "
    "input STRING, n_rows BIGINT, n_labeled BIGINT, test_auc DOUBLE, test_f1 DOUBLE, n_predictions BIGINT"
)


def evaluate(
    spark: SparkSession,
    features_path: str,
    model_dir: str,
    metrics_file: str,
    predictions_dir: str,
    label: str = passengers.LABEL,
    *,
    recipe: Recipe = passengers.FEATURE_SPEC,
    models: ModelStore | None = None,
    experiment: str = DEFAULT_EXPERIMENT,
    runs_dir: str | None = None,
    also_export: Sequence[str] = (),
    n_files: int | None = None,
) -> dict[str, Any]:
    """Score every row once, overwrite the predictions and metrics, and return the run record.

    Predictions are written as a directory of CSV files with headers, one file per task unless
    ``n_files`` is set. They contain the id (if present, under its original column name), ``prediction``
    and ``probability_str``. The metrics file contains ``test_auc`` and ``test_f1`` if the table has the
    label column, otherwise ``n_predictions``. The run is logged under its ``experiment`` in ``runs_dir``,
    which defaults to ``evaluations`` next to the metrics file; see :func:`read_runs`.
    """
    runs_dir = runs_dir or posixpath.join(
        posixpath.dirname(metrics_file), "evaluations"
    )
    model_paths = [model_dir] if files.has_supported_scheme(spark, model_dir) else []
    files.require_disjoint_paths(
        spark, [predictions_dir, metrics_file], [features_path, runs_dir, *model_paths]
    )
    model = (models or ModelStore(spark, recipe.features)).load(model_dir)
    features_df = read_feature_table(spark, features_path, label, recipe)
    partitioned_df = spread(features_df, features_path)
    export_cols = [*get_existing_columns(features_df, [recipe.key]), *also_export]
    has_label = label in features_df.columns
    if has_label:
        scored_df = materialize(
            model.score(rename_label_column(partitioned_df, label)).select(
                *export_cols, LABEL, *SCORE_COLUMNS
            )
        )
    else:
        scored_df = model.score(partitioned_df)

    original_names = restore_column_names(
        features_df, column_names(spark, features_path)
    ).columns
    predictions_df = scored_df.select(
        *(
            col(name).alias(original_names[features_df.columns.index(name)])
            for name in export_cols
        ),
        col("prediction").cast("double").alias("prediction"),
        format_probability_vector(col("probability")).alias("probability_str"),
    )
    write_csv(predictions_df, predictions_dir, n_files=n_files)

    if has_label:
        metrics_row = auc_and_f1(scored_df).first()
        n_labeled = metrics_row.n_positive + metrics_row.n_negative
        counts = {"n_rows": metrics_row.n_rows, "n_labeled": n_labeled}
        metrics = {"test_auc": metrics_row.auc, "test_f1": metrics_row.f1}
    else:
        counts = {"n_rows": features_df.count()}
        metrics = {"n_predictions": counts["n_rows"]}
    files.write_json(spark, metrics_file, metrics)

    run = {
        "experiment": experiment,
        "model_dir": model_dir,
        "run_id": uuid.uuid4().hex,
        "run_name": RUN_NAME,
        "finished_at": datetime.now(timezone.utc).isoformat(),
        "input": features_path,
        **counts,
        **metrics,
    }
    files.write_json(spark, f"{runs_dir}/{run['run_id']}.json", run)
    return run


def read_runs(
    spark: SparkSession, runs_dir: str, experiment: str | None = None
) -> DataFrame:
    """Read the runs logged by :func:`evaluate`, optionally filtered by experiment. Missing metrics are null.

    Each run is stored in its own file, so evaluations can run concurrently. Files truncated by an
    interrupted write are skipped.
    """
    if not files.exists(spark, runs_dir):
        return create_local_df(spark, [], _RUNS_SCHEMA)
    runs = spark.read.json(runs_dir, _RUNS_SCHEMA, multiLine=True, mode="DROPMALFORMED")
    runs = runs.filter(col("run_id").isNotNull())
    return runs if experiment is None else runs.filter(col("experiment") == experiment)


def read_predictions(
    spark: SparkSession, predictions_dir: str, recipe: Recipe = passengers.FEATURE_SPEC
) -> DataFrame:
    """Read the predictions exported by :func:`evaluate`, parsing the class-1 ``probability`` as a double."""
    column_types = {**recipe.id_type, **recipe.feature_types, "prediction": "double"}
    df = read_csv(spark, predictions_dir, column_types, multiline=False)
    return df.withColumn(
        "probability", from_json("probability_str", "array<double>")[1]
    )
