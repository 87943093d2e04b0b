"""Queries for feature engineering, imputation, train/validation splits and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ballast.functions.numeric import nan_to_null
from ballast.operators.columns import LABEL as CANONICAL_LABEL
from ballast.operators.distributions import approx_percentiles
from ballast.operators.features import (
    CategoryEncoder,
    Imputer,
    Indicator,
    Recipe,
    Sum,
    count_imputed_values,
    featurize,
)
from ballast.operators.scaling import feature_stddevs, scale
from ballast.operators.split import EXCLUDED, TRAIN, assign_split_randomly
from ballast.passengers import CONTINUOUS_FEATURES, FEATURES, KEY, LABEL, FEATURE_SPEC
from ballast.plans.preprocess import learn_fill_values, load_spec_with_fill_values
from ballast.queries import inputs
from ballast.sources import files
from ballast.sources.csv_folders import read_csv, write_csv
from ballast.sources.tables import read_spread_table, read_table
from ballast.sources.workspace import make_unique_path

# Features for orders joined to customers: the same transformations applied to non-passenger data.
ORDER_FEATURE_SPEC = Recipe(
    inputs=(
        CategoryEncoder("segment", {"BUILDING": 1}, source="c_mktsegment"),
        CategoryEncoder("status", {"F": 1, "P": 2}, source="o_orderstatus"),
        Imputer("balance", 4500.0, source="c_acctbal"),
        Imputer("price", 250000.0, source="o_totalprice"),
        Imputer("nation_no", 0, "int", source="c_nationkey"),
    ),
    derived=(
        Sum("exposure", ("balance", "price"), dtype="double"),
        Indicator("is_home", of="nation_no", equals=0),
    ),
    key="o_orderkey",
)


def featurize_from_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :data:`ORDER_FEATURE_SPEC` to every order, including those with no matching customer."""
    orders, customers = (
        read_table(spark, data_dir, table) for table in ("orders", "customer")
    )
    joined = orders.join(customers, col("o_custkey") == col("c_custkey"), "left")
    return featurize(joined, ORDER_FEATURE_SPEC)


def default_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that preprocessing imputes with a default, per dataset and raw column."""
    train_counts, test_counts = (
        count_imputed_values(read_table(spark, data_dir, table), FEATURE_SPEC).select(
            lit(dataset).alias("dataset"), "*"
        )
        for dataset, table in inputs.DATASETS.items()
    )
    return train_counts.unionByName(test_counts)


def fill_from_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages and fares in both datasets with the stored training medians."""
    fill_values_path = f"{make_unique_path(spark, 'medians')}/fill_values.json"
    learn_fill_values(
        read_table(spark, data_dir, "passengers_train"),
        CONTINUOUS_FEATURES,
        fill_values_path,
    )
    missing_flags = {
        f"{name}_filled": nan_to_null(name).isNull() for name in CONTINUOUS_FEATURES
    }
    flagged_df = inputs.load_train_and_test(spark, data_dir).withColumns(missing_flags)
    imputed_df = featurize(
        flagged_df,
        load_spec_with_fill_values(spark, fill_values_path),
        ["dataset", *missing_flags],
    )
    return imputed_df.select("dataset", KEY, *CONTINUOUS_FEATURES, *missing_flags)


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the raw ages and fares in both datasets."""
    return approx_percentiles(
        inputs.load_train_and_test(spark, data_dir), CONTINUOUS_FEATURES, ["dataset"]
    )


def train_valid_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training passenger to a split by hashing the ID."""
    return inputs.split_passengers(spark, data_dir).select(KEY, CANONICAL_LABEL, "side")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training passenger to a split at random, as is done for tables without IDs."""
    passengers = read_table(spark, data_dir, "passengers_train")
    return passengers.select(
        KEY, LABEL, "pclass", assign_split_randomly().alias("side")
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the training split's standard deviations and divide the features of both splits by them."""
    split_df = inputs.split_passengers(spark, data_dir).filter(col("side") != EXCLUDED)
    feature_std = (
        split_df.filter(col("side") == TRAIN).agg(feature_stddevs(FEATURES)).first()[0]
    )
    scaling_file = f"{make_unique_path(spark, 'scaling')}/feature_std.json"
    files.write_json(spark, scaling_file, dict(zip(FEATURES, feature_std)))
    return scale(split_df, FEATURES, feature_std).select(KEY, "side", *FEATURES)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw training data as CSV and read it back."""
    passengers = read_spread_table(spark, data_dir, "passengers_train")
    csv_dir = make_unique_path(spark, "csv")
    write_csv(passengers, csv_dir)
    return read_csv(spark, csv_dir, dict(passengers.dtypes))
