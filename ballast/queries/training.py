"""Queries that fit individual candidate models and retrain on served requests."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ballast.operators.columns import LABEL
from ballast.operators.models import score_models_wide
from ballast.operators.training import (
    GradientBoostingLearner,
    Candidate,
    RandomForestLearner,
    TrainValidSplit,
    LogisticLearner,
)
from ballast.passengers import FEATURES, KEY, MODEL_NAME, FEATURE_SPEC
from ballast.plans.retrain import retrain, retrain_on_drift
from ballast.plans.train import train_per_group
from ballast.queries import inputs
from ballast.sources.model_store import ModelStore
from ballast.sources.registry import RegistryStore
from ballast.sources.tables import create_local_df, read_table
from ballast.sources.workspace import make_unique_path

# Requests at or after this timestamp are held out when retraining.
RECENT_FROM = datetime(2025, 3, 24, tzinfo=timezone.utc)


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the training split and score the validation split."""
    return _score_validation_set(spark, data_dir, LogisticLearner())


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training split and score the validation split."""
    return _score_validation_set(spark, data_dir, RandomForestLearner())


def gradient_boosting_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the training split and score the validation split."""
    return _score_validation_set(spark, data_dir, GradientBoostingLearner())


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression's scaling factors and coefficients, one row per term."""
    model = LogisticLearner().fit(_load_train_valid_split(spark, data_dir)).as_linear()
    records = [
        {"term": name, "feature_std": std, "coefficient": coefficient}
        for name, std, coefficient in zip(
            model.features, model.feature_std, model.coefficients
        )
    ]
    records.append({"term": "intercept", "coefficient": model.intercept})
    return create_local_df(
        spark, records, "term STRING, feature_std DOUBLE, coefficient DOUBLE"
    )


def model_save_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model with its feature spec, reload it and score the raw test set.

    The result includes the original model's probability for comparison.
    """
    fitted_model = LogisticLearner().fit(_load_train_valid_split(spark, data_dir))
    model_dir = make_unique_path(spark, "model")
    fitted_model.with_recipe(FEATURE_SPEC).save(model_dir)
    loaded_model = ModelStore(spark).load(model_dir)
    raw_df = read_table(spark, data_dir, "passengers_test")
    return score_models_wide(
        raw_df, {"after": loaded_model, "before": fitted_model}
    ).select(
        KEY,
        *FEATURES,
        col("before.probability").alias("probability_before"),
        col("after.probability").alias("probability_after"),
        "after.prediction",
    )


def logistic_fit_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate a separate logistic regression for each passenger class."""
    split_df = inputs.split_passengers(spark, data_dir)
    return train_per_group(
        split_df, "pclass", FEATURES, make_unique_path(spark, "class-models")
    )


def retrain_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with earlier labeled requests added, then compare with the served model on recent requests."""
    output_dir = make_unique_path(spark, "retrain")
    return retrain(
        read_table(spark, data_dir, "passengers_train"),
        inputs.labeled_requests(spark, data_dir),
        RECENT_FROM,
        inputs.saved_models(spark, data_dir).load("logreg_b"),
        f"{output_dir}/model",
        f"{output_dir}/metrics.json",
    )


def drift_triggered_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's request drift, the serving model version and any retraining triggered."""
    output_dir = make_unique_path(spark, "drift-retraining")
    return retrain_on_drift(
        read_table(spark, data_dir, "passengers_train"),
        inputs.load_request_log(spark, data_dir),
        read_table(spark, data_dir, "request_outcomes"),
        RegistryStore.copy_of(
            inputs.registry(spark, data_dir), f"{output_dir}/registry"
        ),
        MODEL_NAME,
        output_dir,
    )


def _load_train_valid_split(spark: SparkSession, data_dir: str) -> TrainValidSplit:
    return TrainValidSplit(
        inputs.split_passengers(spark, data_dir), FEATURES, keep=[KEY]
    )


def _score_validation_set(
    spark: SparkSession, data_dir: str, candidate: Candidate
) -> DataFrame:
    split = _load_train_valid_split(spark, data_dir)
    scored_df = candidate.fit(split).score(split.valid.spread())
    return scored_df.select(KEY, *FEATURES, LABEL, "probability", "prediction")
