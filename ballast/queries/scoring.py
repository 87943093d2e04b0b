"""Batch scoring and evaluation of saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ballast.functions.periods import utc_week
from ballast.operators.features import featurize, simulate_missing_columns
from ballast.operators.metrics import auc_and_f1, learning_curve
from ballast.operators.models import SCORE_COLUMNS, score_models_long
from ballast.operators.promotion import PRODUCTION
from ballast.operators.split import VALID, assign_split_by_key
from ballast.passengers import KEY, LABEL, MODEL_NAME, FEATURE_SPEC
from ballast.plans.promote import challenge_champion
from ballast.queries import inputs
from ballast.sources.tables import read_spread_table


def batch_score_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a saved logistic regression model."""
    return _score_test_passengers(spark, data_dir, "logreg_c", spread=False)


def batch_score_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with the saved random forest."""
    return _score_test_passengers(spark, data_dir, "forest_a", spread=True)


def batch_score_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with the saved gradient-boosted model."""
    return _score_test_passengers(spark, data_dir, "boosted_a", spread=True)


def boosting_round_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved gradient-boosted model's validation loss and F1 after each boosting round."""
    model = inputs.saved_models(spark, data_dir).load("boosted_a")
    return learning_curve(
        model.margins_by_round(_load_validation_set(spark, data_dir)), "n_trees"
    )


def rescore_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model on the same validation set and compare it with the champion."""
    registry = inputs.registry(spark, data_dir)
    _, champion_dir = registry.newest(MODEL_NAME, PRODUCTION)
    return challenge_champion(
        _load_validation_set(spark, data_dir), registry.models.published(), champion_dir
    )


def backtest_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every saved model's weekly AUC and F1 on requests with a known outcome."""
    labeled_df = inputs.labeled_requests(spark, data_dir).withColumn(
        "week_start", utc_week("received_at")
    )
    scored_df = score_models_long(
        labeled_df, inputs.saved_models(spark, data_dir).published(), "model_dir"
    )
    return auc_and_f1(scored_df, ["model_dir", "week_start"], LABEL).select(
        "model_dir",
        "week_start",
        col("n_rows").alias("n_labeled"),
        "n_positive",
        "auc",
        "f1",
    )


def missing_column_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the Production model on the validation set with one raw column nulled out at a time.

    Preprocessing silently imputes an all-null column; this measures the impact on the metrics. The
    row with a null ``missing_column`` is the baseline, with no column nulled out.
    """
    model = inputs.registry(spark, data_dir).production(MODEL_NAME).model
    passengers = read_spread_table(spark, data_dir, "passengers_train")
    validation_df = passengers.filter(
        (assign_split_by_key(KEY) == VALID) & col(LABEL).isin(0, 1)
    )
    ablated_df = featurize(
        simulate_missing_columns(validation_df, FEATURE_SPEC),
        FEATURE_SPEC,
        ["missing_column", LABEL],
    )
    return auc_and_f1(model.score(ablated_df), ["missing_column"], LABEL).select(
        "missing_column", "n_rows", expr("tp + fp AS n_predicted_positive"), "auc", "f1"
    )


def _score_test_passengers(
    spark: SparkSession, data_dir: str, model_dir: str, spread: bool
) -> DataFrame:
    model = inputs.saved_models(spark, data_dir).load(model_dir)
    return model.score(
        inputs.load_features(spark, data_dir, "passengers_test", spread)
    ).select(KEY, *SCORE_COLUMNS)


def _load_validation_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.split_passengers(spark, data_dir, spread=True).filter(
        col("side") == VALID
    )
