"""Model selection by k-fold cross-validation, which has lower variance than a single split."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ballast import passengers
from ballast.operators.columns import LABEL, require_columns, rename_label_column
from ballast.operators.features import Recipe
from ballast.operators.split import (
    EXCLUDED,
    TRAIN,
    VALID,
    assign_fold_by_key,
    split_examples,
)
from ballast.operators.training import (
    CANDIDATES,
    Candidate,
    TrainValidSplit,
    run_concurrently,
    validate_models,
)
from ballast.plans.export import export
from ballast.plans.preprocess import read_feature_table
from ballast.sources import files
from ballast.sources.tables import create_local_df
from ballast.sources.versioned_folder import require_versioned_dir
from ballast.sources.workspace import materialize

_REPORT_SCHEMA = (
    "algorithm STRING, fold_no INT, n_train BIGINT, n_valid BIGINT, val_auc DOUBLE, val_f1 DOUBLE, "
    "mean_auc DOUBLE, mean_f1 DOUBLE, is_best BOOLEAN"
)


def cross_validate(
    spark: SparkSession,
    features_path: str,
    export_dir: str,
    metrics_file: str,
    label: str = passengers.LABEL,
    *,
    n_folds: int = 5,
    feature_spec: Recipe = passengers.FEATURE_SPEC,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Cross-validate the candidates, export the best one, and return one row per candidate and fold.

    Folds are assigned by a hash of the id and share one materialized copy of the data. Candidates are
    ranked by mean AUC, then mean F1, then their order in ``candidates``. The best is refitted on all
    folds and replaces the exported model, and its name and mean metrics are written as JSON. Raises
    ``ValueError`` before any fitting if a fold is missing a class.
    """
    candidates_by_algorithm = {
        candidate.algorithm: candidate for candidate in candidates
    }
    if not 0 < len(candidates_by_algorithm) == len(candidates) or n_folds < 2:
        raise ValueError(
            "there must be two folds or more, and candidates of different algorithms"
        )
    files.require_disjoint_paths(spark, [export_dir, metrics_file], [features_path])
    require_versioned_dir(spark, export_dir)
    features_df = rename_label_column(
        read_feature_table(spark, features_path, label, feature_spec), label
    )
    require_columns(features_df, [feature_spec.key or "an id"])
    usable_df = split_examples(
        features_df, feature_spec.features, feature_spec.key
    ).filter(col("side") != EXCLUDED)
    folds_df = materialize(
        usable_df.select(
            *feature_spec.features,
            LABEL,
            assign_fold_by_key(feature_spec.key, n_folds).alias("fold"),
        )
    )

    def build_split(is_validation: Column) -> TrainValidSplit:
        split_df = folds_df.withColumn(
            "side", when(is_validation, VALID).otherwise(TRAIN)
        )
        return TrainValidSplit(split_df, feature_spec.features, are_stored=True)

    folds = [build_split(col("fold") == fold_no) for fold_no in range(n_folds)]
    for fold in folds:
        fold.valid.require_both_classes()

    def evaluate_fold(fold_no: int) -> list[dict]:
        fold = folds[fold_no]
        models = dict(
            zip(
                candidates_by_algorithm,
                run_concurrently(
                    spark, lambda candidate: candidate.fit(fold), candidates
                ),
            )
        )
        metric_rows = validate_models(
            fold.valid.spread(), models, "algorithm"
        ).collect()
        return [
            row.asDict() | {"fold_no": fold_no, "n_train": fold.train.n_rows}
            for row in metric_rows
        ]

    results = [
        row
        for fold_results in run_concurrently(spark, evaluate_fold, range(n_folds))
        for row in fold_results
    ]
    mean_metrics = {
        name: {
            f"mean_{metric}": fmean(
                row[f"val_{metric}"] for row in results if row["algorithm"] == name
            )
            for metric in ("auc", "f1")
        }
        for name in candidates_by_algorithm
    }
    best_algorithm = max(
        candidates_by_algorithm,
        key=lambda name: (
            mean_metrics[name]["mean_auc"],
            mean_metrics[name]["mean_f1"],
        ),
    )
    best_model = candidates_by_algorithm[best_algorithm].fit(build_split(lit(False)))
    export(
        spark,
        best_model,
        {"best_model": best_algorithm, **mean_metrics[best_algorithm]},
        export_dir,
        metrics_file,
    )
    report = [
        row
        | mean_metrics[row["algorithm"]]
        | {"is_best": row["algorithm"] == best_algorithm}
        for row in results
    ]
    return create_local_df(spark, report, _REPORT_SCHEMA)
