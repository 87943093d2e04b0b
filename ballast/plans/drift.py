"""Feature drift detection between new passenger data and the training baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballast import passengers
from ballast.operators.distributions import value_counts
from ballast.operators.drift import (
    DRIFT_THRESHOLD,
    build_baseline_profile,
    bin_value_counts,
    compare_features,
    get_profile_bin_edges,
    psi_against_profile,
)
from ballast.operators.features import Recipe, featurize
from ballast.sources.tables import store


def detect_drift(
    baseline_df: DataFrame,
    new_df: DataFrame,
    threshold: float = DRIFT_THRESHOLD,
    *,
    feature_spec: Recipe = passengers.FEATURE_SPEC,
    continuous_features: Sequence[str] = passengers.CONTINUOUS_FEATURES,
) -> DataFrame:
    """Featurize two raw tables and return PSI, KS and a drift flag for each feature.

    A feature is flagged as ``drifted`` if either metric exceeds the threshold.
    """
    featurized_dfs = (featurize(df, feature_spec) for df in (baseline_df, new_df))
    return compare_features(
        *featurized_dfs, feature_spec.features, continuous_features, threshold
    )


def write_baseline_profile(
    baseline_df: DataFrame,
    path: str,
    *,
    feature_spec: Recipe = passengers.FEATURE_SPEC,
    continuous_features: Sequence[str] = passengers.CONTINUOUS_FEATURES,
) -> DataFrame:
    """Write the feature profile of a raw table, so that later drift checks do not need to rescan it."""
    return store(
        build_baseline_profile(
            featurize(baseline_df, feature_spec),
            feature_spec.features,
            continuous_features,
        ),
        path,
    )


def write_feature_statistics(
    new_df: DataFrame,
    path: str,
    group_by: Sequence[str] = (),
    *,
    feature_spec: Recipe = passengers.FEATURE_SPEC,
) -> DataFrame:
    """Write the feature value counts for each group of a raw table.

    The counts are independent of the baseline, so they can be compared with any baseline, including a later one.
    """
    return store(
        value_counts(
            featurize(new_df, feature_spec, keep=group_by),
            feature_spec.features,
            group_by,
        ),
        path,
    )


def detect_drift_in_statistics(
    spark: SparkSession,
    baseline_path: str,
    statistics_path: str,
    threshold: float = DRIFT_THRESHOLD,
    *,
    continuous_features: Sequence[str] = passengers.CONTINUOUS_FEATURES,
) -> DataFrame:
    """Compare the output of :func:`write_feature_statistics` with that of :func:`write_baseline_profile`.

    The result matches a comparison of the raw tables without scanning either: ``n_baseline``, ``n_new``,
    ``psi`` and ``drifted`` per group and feature. The last two are null if the baseline is empty.
    """
    profile_df = spark.read.parquet(baseline_path)
    counts_df = spark.read.parquet(statistics_path)
    group_by = [
        name for name in counts_df.columns if name not in ("feature", "value", "n_rows")
    ]
    binned_df = bin_value_counts(
        counts_df, get_profile_bin_edges(profile_df, continuous_features), group_by
    )
    baseline_sizes = profile_df.groupBy("feature").agg(
        F.sum("n_rows").alias("n_baseline")
    )
    psi_df = psi_against_profile(binned_df, profile_df, group_by, threshold).join(
        baseline_sizes, "feature", "left"
    )
    return psi_df.fillna(0, ["n_baseline"]).select(
        *group_by, "feature", "n_baseline", "n_new", "psi", "drifted"
    )
