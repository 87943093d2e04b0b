"""Build the feature tables for training and evaluation from raw passenger data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ballast import passengers
from ballast.operators.columns import require_columns, restore_column_names
from ballast.operators.distributions import medians
from ballast.operators.features import Recipe, featurize
from ballast.sources import files
from ballast.sources.csv_folders import column_names, read_parquet_or_csv, write_csv


def preprocess(
    spark: SparkSession,
    train_in: str,
    test_in: str,
    train_out: str,
    test_out: str,
    label: str = passengers.LABEL,
    *,
    spec: Recipe = passengers.FEATURE_SPEC,
    keep_test_label: bool = False,
    multiline: bool | None = None,
    n_files: int | None = None,
) -> None:
    """Apply one feature spec to both inputs, and overwrite both outputs as CSV directories with headers.

    Each input is Parquet, or a CSV file or directory with a header. Each output contains the id, the
    features and, for training, the label, named as in its input; id and label are optional. No rows
    are dropped. All paths and columns are validated before anything is written. ``multiline`` is
    passed to :func:`read_csv` and ``n_files`` to :func:`write_csv`.
    """
    files.require_disjoint_paths(spark, [train_out, test_out], [train_in, test_in])
    for path in (train_out, test_out):
        files.require_safe_to_overwrite(spark, path)
    train_df = prepare_features(
        spark, train_in, label, spec, keep_label=True, multiline=multiline
    )
    test_df = prepare_features(
        spark, test_in, label, spec, keep_label=keep_test_label, multiline=multiline
    )
    write_csv(train_df, train_out, n_files=n_files)
    write_csv(test_df, test_out, n_files=n_files)


def prepare_features(
    spark: SparkSession,
    path: str,
    label: str,
    spec: Recipe,
    *,
    keep_label: bool,
    multiline: bool | None,
) -> DataFrame:
    """Build the feature table for one raw dataset, preserving its original column names."""
    raw_df = read_raw(spark, path, label, spec, multiline=multiline)
    return restore_column_names(
        featurize(raw_df, spec, keep=[label] if keep_label else []),
        column_names(spark, path),
    )


def read_raw(
    spark: SparkSession,
    path: str,
    label: str = passengers.LABEL,
    spec: Recipe = passengers.FEATURE_SPEC,
    *,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a raw dataset with typed id, label and source columns; raise if a source column is missing."""
    column_types = {**spec.id_type, **spec.source_types, label: "int"}
    df = read_parquet_or_csv(spark, path, column_types, multiline=multiline)
    require_columns(df, spec.source_types)
    return df


def read_feature_table(
    spark: SparkSession,
    path: str,
    label: str = passengers.LABEL,
    spec: Recipe = passengers.FEATURE_SPEC,
) -> DataFrame:
    """Read a feature table written by :func:`preprocess`, or a Parquet table with the same columns."""
    column_types = {**spec.id_type, **spec.feature_types, label: "int"}
    df = read_parquet_or_csv(spark, path, column_types, multiline=False)
    require_columns(df, spec.features)
    return df


def learn_fill_values(
    train_df: DataFrame,
    features: Sequence[str],
    path: str,
    spec: Recipe = passengers.FEATURE_SPEC,
) -> None:
    """Write the training medians of raw features as JSON, for :func:`load_spec_with_fill_values`.

    A feature with no non-null values keeps the spec's default.
    """
    defaults = {rule.name: rule.value for rule in spec.inputs if rule.name in features}
    feature_medians = dict(medians(train_df, features).collect())
    files.write_json(train_df.sparkSession, path, defaults | feature_medians)


def load_spec_with_fill_values(
    spark: SparkSession, path: str, spec: Recipe = passengers.FEATURE_SPEC
) -> Recipe:
    """Return the feature spec with the fill values saved by :func:`learn_fill_values`."""
    return spec.with_fills(files.read_json(spark, path))
