"""Input loaders shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ballast.operators import requests as request_rules
from ballast.operators.columns import rename_label_column
from ballast.operators.features import featurize
from ballast.operators.split import split_examples
from ballast.passengers import FEATURES, KEY, LABEL, FEATURE_SPEC, REQUEST_FIELDS
from ballast.sources.model_store import ModelStore
from ballast.sources.registry import RegistrySnapshot
from ballast.sources.tables import read_spread_table, read_table

DATASETS = {"train": "passengers_train", "test": "passengers_test"}


def load_train_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw training and test passengers, with a ``dataset`` column identifying the source."""
    train_df, test_df = (
        read_table(spark, data_dir, table).withColumn("dataset", lit(dataset))
        for dataset, table in DATASETS.items()
    )
    return train_df.unionByName(test_df, allowMissingColumns=True)


def load_features(
    spark: SparkSession, data_dir: str, table: str, spread: bool = False
) -> DataFrame:
    """Load a passenger table's id, features and label; set ``spread`` to repartition for tree model scoring."""
    reader = read_spread_table if spread else read_table
    return featurize(reader(spark, data_dir, table), FEATURE_SPEC, keep=[LABEL])


def split_passengers(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Return the training features with their ``label`` and split assignment (``side``)."""
    labeled_df = rename_label_column(
        load_features(spark, data_dir, "passengers_train", spread), LABEL
    )
    return split_examples(labeled_df, FEATURES, KEY)


def load_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_spread_table(spark, data_dir, "score_requests")


def load_accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_rules.get_accepted_requests(
        load_request_log(spark, data_dir), REQUEST_FIELDS
    )


def labeled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes = read_table(spark, data_dir, "request_outcomes")
    return request_rules.join_outcomes(
        load_accepted_requests(spark, data_dir), outcomes, LABEL
    )


def load_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_spread_table(spark, data_dir, "manifest_files")


def saved_models(spark: SparkSession, data_dir: str) -> ModelStore:
    return ModelStore(spark, FEATURES, data_dir)


def registry(spark: SparkSession, data_dir: str) -> RegistrySnapshot:
    return RegistrySnapshot.from_tables(spark, data_dir, FEATURES)
