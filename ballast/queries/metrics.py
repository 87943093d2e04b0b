"""Evaluation metrics for candidate models, computed from the validation scores in ``holdout_scores``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ballast.operators import metrics
from ballast.operators.selection import rank_candidates
from ballast.operators.training import CANDIDATES
from ballast.passengers import LABEL
from ballast.sources.tables import read_table

CANDIDATE_KEY = ("model_name", "algorithm")
SEGMENT_LEVELS = ((), ("pclass",), ("sex",), ("pclass", "sex"))


def confusion_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's confusion matrix, precision, recall and F1."""
    return metrics.confusion_metrics(
        _load_holdout_scores(spark, data_dir), CANDIDATE_KEY, LABEL
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's exact area under the ROC curve."""
    return metrics.roc_auc(
        _load_holdout_scores(spark, data_dir), CANDIDATE_KEY, LABEL, "score"
    )


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each candidate's AUC to within 0.002 using sketches of its scores."""
    return metrics.approx_auc(
        _load_holdout_scores(spark, data_dir), CANDIDATE_KEY, LABEL, "score"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each candidate's ROC and precision-recall curves."""
    return metrics.roc_curve(
        _load_holdout_scores(spark, data_dir), CANDIDATE_KEY, LABEL, "score"
    ).drop("fn")


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes each candidate's F1, along with its F1 at 0.5."""
    curve = metrics.roc_curve(
        _load_holdout_scores(spark, data_dir), CANDIDATE_KEY, LABEL, "score"
    )
    return metrics.best_f1_threshold(curve, CANDIDATE_KEY)


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each candidate's probability calibration across ten bins."""
    return metrics.calibration(
        _load_holdout_scores(spark, data_dir), CANDIDATE_KEY, LABEL, "score"
    )


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's AUC and F1 overall, by passenger class, by sex and by both."""
    segments = metrics.explode_segments(
        _load_holdout_scores(spark, data_dir), SEGMENT_LEVELS
    )
    metrics_df = metrics.auc_and_f1(
        segments, [*CANDIDATE_KEY, "segment"], LABEL, "score"
    )
    return metrics_df.select(*CANDIDATE_KEY, "segment", "n_rows", "auc", "f1")


def compare_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidates for each model name by AUC, then F1."""
    metrics_df = metrics.auc_and_f1(
        _load_holdout_scores(spark, data_dir), CANDIDATE_KEY, LABEL, "score"
    ).select(*CANDIDATE_KEY, col("auc").alias("val_auc"), col("f1").alias("val_f1"))
    return rank_candidates(
        metrics_df, [candidate.algorithm for candidate in CANDIDATES], ["model_name"]
    )


def _load_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")
