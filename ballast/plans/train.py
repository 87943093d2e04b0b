"""Train candidates on a feature table, record their runs, and export and register the best model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from ballast import passengers
from ballast.operators.columns import LABEL, get_existing_columns, rename_label_column
from ballast.operators.features import Recipe
from ballast.operators.grouped_training import fit_per_group, score_per_group
from ballast.operators.metrics import auc_and_f1
from ballast.operators.selection import rank_candidates
from ballast.operators.split import EXCLUDED, VALID, split_examples
from ballast.operators.training import (
    CANDIDATES,
    Candidate,
    TrainValidSplit,
    LogisticLearner,
    run_concurrently,
    validate_models,
)
from ballast.plans.export import export
from ballast.plans.preprocess import read_feature_table
from ballast.sources import files
from ballast.sources.registry import RegistryStore, Run
from ballast.sources.tables import create_local_df, store, table_path
from ballast.sources.versioned_folder import require_versioned_dir
from ballast.sources.workspace import materialize

_REPORT_SCHEMA = (
    "algorithm STRING, candidate_no INT, n_train BIGINT, n_valid BIGINT, val_auc DOUBLE, "
    "val_f1 DOUBLE, is_best BOOLEAN, champion_auc DOUBLE, stage STRING"
)


def split_train_valid(
    df: DataFrame, features: Sequence[str], key: str | None, label: str
) -> TrainValidSplit:
    """Split a labeled feature table 80/20, by key if that column exists and randomly otherwise."""
    key_cols = get_existing_columns(df, [key])
    split_df = split_examples(
        rename_label_column(df, label), features, key if key_cols else None
    )
    return TrainValidSplit(split_df, features, keep=key_cols)


def fit_and_validate(
    df: DataFrame,
    features: Sequence[str],
    key: str | None,
    label: str,
    candidate: Candidate = LogisticLearner(),
) -> DataFrame:
    """Split a labeled feature table, fit one candidate and return its validation metrics."""
    split = split_train_valid(df, features, key, label)
    models = {candidate.algorithm: candidate.fit(split)}
    return validate_models(split.valid.rows, models, "algorithm").select(
        "algorithm",
        lit(split.train.n_rows).cast("long").alias("n_train"),
        "n_valid",
        lit(split.valid.n_positive).cast("long").alias("n_positive"),
        "val_auc",
        "val_f1",
    )


def train_per_group(
    df: DataFrame,
    group_col: str,
    features: Sequence[str],
    models_dir: str,
    learner: LogisticLearner = LogisticLearner(),
) -> DataFrame:
    """Fit, publish and validate one logistic model per group; ``df`` needs ``label`` and ``side`` columns.

    Models are published in ``models_dir`` as ``<group_col>=<value>``. A group whose training rows
    lack a class gets ``fitted`` set to false and null metrics, without affecting other groups.
    """
    columns = dict.fromkeys([group_col, *features, LABEL, "side"])
    examples_df = materialize(df.filter(col("side") != EXCLUDED).select(*columns))
    is_validation = col("side") == VALID
    model_dir = concat_ws(
        "=", lit(group_col), coalesce(col(group_col).cast("string"), lit("null"))
    )
    fitted_df = fit_per_group(
        examples_df.filter(~is_validation), group_col, features, learner
    ).withColumns({"model_dir": model_dir, "algorithm": lit(learner.algorithm)})
    models_df = store(fitted_df, table_path(models_dir, "saved_models"))

    # Keep training rows with their label and score masked, so the same pass can count them.
    scored_df = score_per_group(examples_df, models_df, group_col, features)
    masked_cols = {
        name: when(is_validation, col(name)) for name in (LABEL, "raw_score")
    }
    masked_df = scored_df.withColumns(
        {**masked_cols, "fitted": col("probability").isNotNull()}
    )
    metrics_df = auc_and_f1(masked_df.fillna(0.0, ["raw_score"]), [group_col, "fitted"])
    n_valid = col("n_positive") + col("n_negative")
    return metrics_df.select(
        group_col,
        (col("n_rows") - n_valid).alias("n_train"),
        n_valid.alias("n_valid"),
        "fitted",
        *(
            when(col("fitted"), col(metric)).alias(f"val_{metric}")
            for metric in ("auc", "f1")
        ),
    )


def train(
    spark: SparkSession,
    features_path: str,
    export_dir: str,
    metrics_file: str,
    model_name: str,
    registry_dir: str,
    label: str = passengers.LABEL,
    *,
    recipe: Recipe = passengers.FEATURE_SPEC,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Fit all candidates on the same split, and submit the best model to the promotion gate.

    Each candidate is recorded as a registry run with its metrics and saved model. The best model is
    not refitted. It overwrites the export whether or not it is promoted, and its metrics are written
    as JSON. Registry versions are updated last, so a job that fails earlier releases nothing, and
    other jobs may use the same registry concurrently. Returns one row per candidate.
    """
    algorithms = [candidate.algorithm for candidate in candidates]
    if len(set(algorithms)) != len(algorithms) or not algorithms:
        raise ValueError(
            f"the candidates must be of different algorithms, not {algorithms}"
        )
    files.require_disjoint_paths(
        spark, [export_dir, metrics_file], [features_path, registry_dir]
    )
    require_versioned_dir(spark, export_dir)
    features_df = read_feature_table(spark, features_path, label, recipe)
    split = split_train_valid(features_df, recipe.features, recipe.key, label)
    split.valid.require_both_classes()
    registry = RegistryStore(spark, registry_dir)

    def fit_and_save(candidate: Candidate) -> Run:
        started_at = datetime.now(timezone.utc)
        return registry.save_model(candidate.fit(split), started_at)

    runs = dict(zip(algorithms, run_concurrently(spark, fit_and_save, candidates)))
    models = {name: run.model for name, run in runs.items()}
    metrics_df = validate_models(split.valid.spread(), models, "algorithm")
    rankings = {
        row.algorithm: row for row in rank_candidates(metrics_df, algorithms).collect()
    }
    best_row = next(row for row in rankings.values() if row.is_best)
    best_run = runs[best_row.algorithm]

    runs_df = registry.record_job(
        model_name, list(runs.values()), [rankings[name] for name in runs]
    )
    metrics = {
        "best_model": best_row.algorithm,
        "val_auc": best_row.val_auc,
        "val_f1": best_row.val_f1,
    }
    export(spark, best_run.model, metrics, export_dir, metrics_file)
    challenger_df = runs_df.filter(col("run_id") == best_run.run_id)
    decision = registry.register(
        challenger_df.select("model_name", "run_id", "val_auc")
    ).decisions.first()

    report = [
        rankings[name].asDict()
        | {
            "candidate_no": candidate_no,
            "n_train": split.train.n_rows,
            "champion_auc": decision.champion_auc,
            "stage": decision.stage if rankings[name].is_best else None,
        }
        for candidate_no, name in enumerate(algorithms, start=1)
    ]
    return create_local_df(spark, report, _REPORT_SCHEMA)
