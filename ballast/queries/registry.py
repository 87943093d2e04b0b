"""Queries over training runs and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ballast.operators import metrics, promotion, selection
from ballast.operators.training import run_concurrently
from ballast.passengers import LABEL
from ballast.queries import inputs
from ballast.queries.metrics import CANDIDATE_KEY, compare_candidates
from ballast.sources.registry import RegistryStore
from ballast.sources.tables import read_table, store
from ballast.sources.workspace import make_unique_path

N_WRITERS = 4


def select_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each training job's best run, write its metrics as JSON and read them back."""
    best_runs = selection.get_job_winners(read_table(spark, data_dir, "training_runs"))
    return store(best_runs, make_unique_path(spark, "winners"), "json")


def algorithm_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each algorithm's monthly win frequency and its gap to the best run."""
    return selection.algorithm_leaderboard(read_table(spark, data_dir, "training_runs"))


def champion_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model name's current Production version, with its stored AUC and saved model."""
    registry = inputs.registry(spark, data_dir)
    return promotion.get_champions(registry.versions, registry.runs)


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model name's best new candidate would replace its champion (dry run)."""
    registry = inputs.registry(spark, data_dir)
    best_candidates = compare_candidates(spark, data_dir).filter("is_best")
    return promotion.gate(best_candidates, registry.versions, registry.runs).select(
        "model_name",
        col("algorithm").alias("best_model"),
        "val_auc",
        "val_f1",
        "champion_version",
        "champion_auc",
        "stage",
        "n_to_archive",
    )


def promotion_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the AUC difference between each candidate and its champion is statistically significant."""
    registry = inputs.registry(spark, data_dir)
    scores = read_table(spark, data_dir, "holdout_scores")
    candidate_aucs = metrics.auc_with_std_error(scores, CANDIDATE_KEY, LABEL, "score")
    splits = read_table(spark, data_dir, "training_splits")
    return promotion.compare_with_champions(
        candidate_aucs, registry.versions, registry.runs, splits
    )


def promotion_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the registry by replaying the training runs through the promotion rule alone."""
    return promotion.replay_promotions(read_table(spark, data_dir, "training_runs"))


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry versions that would cause incorrect serving or promotion decisions."""
    registry = inputs.registry(spark, data_dir)
    return promotion.audit_registry(registry.versions, registry.runs)
