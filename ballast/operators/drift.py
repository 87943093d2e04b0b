"""Measure data drift between a baseline and new data using PSI and KS.

The population stability index (PSI) compares bin proportions. Continuous features are binned at the
baseline's deciles, discrete features have one bin per value, and missing values have their own bin.
The Kolmogorov-Smirnov distance (KS) is the maximum difference between the cumulative distribution
functions (CDFs) of the non-missing values. Both metrics are null if either sample is empty.

Rows are aggregated to value counts before any sort or join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    zip_with,
)

from ballast.functions.numeric import nan_to_null, psi_term
from ballast.functions.sketches import quantile_points, ks_distance
from ballast.functions.sql_text import literal, quoted
from ballast.operators.distributions import (
    create_feature_names_df,
    unpivot_features,
    ranked_value_counts,
    value_counts,
)
from ballast.operators.metrics import DEFAULT_THRESHOLD
from ballast.operators.running import running_aggregates
from ballast.sources.workspace import materialize

DRIFT_THRESHOLD = 0.1
# Maximum number of distinct values, across all features, whose baseline ranks are broadcast.
MAX_BROADCAST_VALUES = 200_000

_N_BINS = 10
# Quantile points per sample. Keeps the estimated KS within 1/500 + 1/10,000 of the exact value.
_SKETCH_POINTS = 500
_SAMPLE_COUNT_EXPRS = (
    "count_if(NOT is_new) AS n_baseline",
    "count_if(is_new) AS n_new",
)


def compare_features(
    baseline: DataFrame,
    new: DataFrame,
    features: Sequence[str],
    continuous_features: Sequence[str],
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Return ``n_baseline``, ``n_new``, ``psi``, ``ks`` and ``drifted`` for each feature."""
    measurements_df = unpivot_features(
        _union_baseline_and_new(baseline, new, features), features, ["is_new"]
    )
    drift_df = compare_measurements(
        measurements_df, "feature", col("feature").isin(*continuous_features)
    )
    all_features_df = create_feature_names_df(baseline, features).join(
        drift_df, "feature", "left"
    )
    return all_features_df.fillna(0, ["n_baseline", "n_new"]).withColumn(
        "drifted", greatest("psi", "ks") > threshold
    )


def compare_measurements(
    measurements_df: DataFrame, key: str, is_continuous: Column
) -> DataFrame:
    """Compute sample sizes, ``psi`` and ``ks`` per key from a long-format table of ``value`` and ``is_new``."""
    ranked_df = _ranked_values(measurements_df, key)
    cdf_diff = expr(
        "abs(try_divide(known_baseline_before + known_baseline, known_baseline_overall)"
        " - try_divide(known_new_before + known_new, known_new_overall))"
    )
    bin_key = when(
        is_continuous & col("value").isNotNull(), _decile_index("known_baseline")
    )
    bins_df = ranked_df.groupBy(key, coalesce(bin_key, "value")).agg(
        *(F.sum(count_col).alias(count_col) for count_col in ("n_baseline", "n_new")),
        _psi_term_of_bin().alias("psi_term"),
        F.max(cdf_diff).alias("gap"),
    )
    return bins_df.groupBy(key).agg(
        *(F.sum(count_col).alias(count_col) for count_col in ("n_baseline", "n_new")),
        F.sum("psi_term").alias("psi"),
        F.max("gap").alias("ks"),
    )


def compare_histograms(
    baseline: DataFrame,
    new: DataFrame,
    continuous_cols: Sequence[str],
    discrete_cols: Sequence[str],
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Return the counts and ``psi`` contribution of each non-empty ``bin`` of each raw column.

    Bins are labeled ``missing``, ``bin=<number>`` or ``value=<text>``. Discrete columns may be strings.
    """
    combined_df = _union_baseline_and_new(
        baseline, new, [*continuous_cols, *discrete_cols]
    )
    count_cols = ("n_baseline", "n_new")

    ranked_df = _ranked_values(
        unpivot_features(combined_df, continuous_cols, ["is_new"]), "feature"
    )
    decile = when(col("value").isNotNull(), _decile_index("known_baseline")).alias(
        "decile"
    )
    deciles_df = ranked_df.groupBy("feature", decile).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    bin_no = count("decile").over(Window.partitionBy("feature").orderBy("decile")) - 1
    decile_label = when(col("decile").isNotNull(), concat(lit("bin="), bin_no))

    strings_df = combined_df.select(
        "is_new", *(_cast_to_string(combined_df, name) for name in discrete_cols)
    )
    category_label = concat(lit("value="), "value")
    categories_df = (
        strings_df.unpivot(
            "is_new", list(map(quoted, discrete_cols)), "feature", "value"
        )
        .groupBy("feature", "value")
        .agg(*map(expr, _SAMPLE_COUNT_EXPRS))
    )

    bins_df = materialize(
        deciles_df.select("feature", decile_label.alias("bin"), *count_cols)
        .unionByName(
            categories_df.select("feature", category_label.alias("bin"), *count_cols)
        )
        .fillna("missing", ["bin"])
    )
    # The totals and PSI sums have one row per column, so they are safe to broadcast.
    totals_df = bins_df.groupBy("feature").agg(
        *(F.sum(name).alias(f"{name}_overall") for name in count_cols)
    )
    shares = (try_divide(name, f"{name}_overall") for name in count_cols)
    terms_df = bins_df.join(broadcast(totals_df), "feature").withColumn(
        "psi_term", psi_term(*shares)
    )
    psi_df = terms_df.groupBy("feature").agg(F.sum("psi_term").alias("psi"))
    return terms_df.join(broadcast(psi_df), "feature").select(
        col("feature").alias("column_name"),
        "bin",
        *count_cols,
        "psi_term",
        "psi",
        (col("psi") > threshold).alias("drifted"),
    )


def build_baseline_profile(
    df: DataFrame, features: Sequence[str], continuous_features: Sequence[str]
) -> DataFrame:
    """Summarize the baseline for later PSI checks, with one row per feature and non-empty bin.

    Each row has ``bin_no``, ``low``, ``high``, ``mean_value``, ``n_rows`` and ``share``, plus the
    bin's upper ``edge``, if any, and the ``bin`` key that :func:`bin_counts` assigns to it.
    """
    counts_df = value_counts(df, features).withColumn("n_values", lit(1))
    ranked_df = running_aggregates(
        counts_df, ["feature"], "value", sums=["n_rows", "n_values"]
    )
    is_continuous = col("feature").isin(*continuous_features)
    bins_df = ranked_df.groupBy(
        "feature",
        when(is_continuous, 0).otherwise(col("n_values_before")).alias("first_no"),
        _decile_index("n_rows").alias("decile"),
    ).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        expr("sum(value * n_rows) / sum(n_rows) AS mean_value"),
        F.sum("n_rows").alias("n_rows"),
        expr("sum(n_rows) / max(n_rows_overall) AS share"),
        F.max(_decile_index("n_rows", inclusive=True)).alias("next_decile"),
    )
    # Window partitions stay small: one row for a discrete value, at most ten for a continuous feature.
    bin_rank = row_number().over(
        Window.partitionBy("feature", "first_no").orderBy("decile")
    )
    has_edge = is_continuous & (col("next_decile") > col("decile"))
    return bins_df.withColumn(
        "bin_no", (col("first_no") + bin_rank - 1).cast("int")
    ).select(
        *("feature", "bin_no", "low", "high", "mean_value", "n_rows", "share"),
        when(has_edge, col("high")).alias("edge"),
        when(is_continuous, col("bin_no")).otherwise(col("low")).alias("bin"),
    )


def get_profile_bin_edges(
    profile_df: DataFrame, continuous_features: Sequence[str]
) -> dict[str, list[float]]:
    """Collect the bin edges of a profile's continuous features, at most nine per feature."""
    edge_rows = (
        profile_df.filter(col("edge").isNotNull()).select("feature", "edge").collect()
    )
    return {
        name: [row.edge for row in edge_rows if row.feature == name]
        for name in continuous_features
    }


def bin_counts(
    df: DataFrame,
    features: Sequence[str],
    edges_by_feature: Mapping[str, Sequence[float]],
    by: Sequence[str],
) -> DataFrame:
    """Count ``n_rows`` per group, feature and profile ``bin``. Also supports streaming DataFrames."""
    binned_df = df.withColumns(
        {name: _bin_index(name, edges) for name, edges in edges_by_feature.items()}
    )
    return value_counts(binned_df, features, by).withColumnRenamed("value", "bin")


def bin_value_counts(
    counts_df: DataFrame,
    edges_by_feature: Mapping[str, Sequence[float]],
    by: Sequence[str],
) -> DataFrame:
    """Compute :func:`bin_counts` from counts already aggregated by feature and ``value``."""
    bin_exprs = (
        when(col("feature") == name, _bin_index("value", edges))
        for name, edges in edges_by_feature.items()
    )
    grouped = counts_df.groupBy(
        *by, "feature", coalesce(*bin_exprs, col("value")).alias("bin")
    )
    return grouped.agg(F.sum("n_rows").alias("n_rows"))


def psi_against_profile(
    counts_df: DataFrame,
    profile_df: DataFrame,
    by: Sequence[str],
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute ``n_new``, ``psi`` and ``drifted`` per group and feature from :func:`bin_counts` output.

    Groups are not joined to the bins they have no rows in. The contribution of those bins is the
    feature's PSI with every bin empty, minus the empty-bin terms of the bins the group does occupy.
    """
    keys = [*by, "feature"]
    empty_bin_term = psi_term(col("share"), lit(0.0))
    feature_totals_df = profile_df.groupBy("feature").agg(
        count("*").alias("n_bins"), F.sum(empty_bin_term).alias("all_if_empty")
    )
    keyed_df = counts_df.withColumn("_key", struct(*keys))
    group_sizes_df = keyed_df.groupBy("_key").agg(F.sum("n_rows").alias("n_new"))
    observed_bin_term = psi_term(
        coalesce("share", lit(0.0)), col("n_rows") / col("n_new")
    )
    group_terms_df = (
        keyed_df.join(group_sizes_df, "_key")
        .join(profile_df.select("feature", "bin", "share"), ["feature", "bin"], "left")
        .groupBy(*keys, "n_new")
        .agg(
            F.sum(observed_bin_term).alias("own_terms"),
            count("share").alias("n_own_bins"),
            coalesce(F.sum(empty_bin_term), lit(0.0)).alias("own_if_empty"),
        )
    )
    psi = expr("own_terms + IF(n_own_bins = n_bins, 0, all_if_empty - own_if_empty)")
    return group_terms_df.join(feature_totals_df, "feature", "left").select(
        *keys, "n_new", psi.alias("psi"), (psi > threshold).alias("drifted")
    )


def expected_psi_noise(
    group_sizes_df: DataFrame, profile_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Estimate ``noise`` per group and feature: the expected PSI of ``n_new`` rows with no drift.

    This is ``(bins - 1) * (1/n + 1/m)``, plus each bin's empty-bin term weighted by the probability
    that the bin is empty.
    """
    empty_probability = F.pow(1 - col("share"), col("n_new"))
    sampling_noise = (count("*") - 1) * (1 / col("n_new") + 1 / F.sum("n_rows"))
    bins_df = group_sizes_df.select(*by, "feature", "n_new").join(
        profile_df.select("feature", "n_rows", "share"), "feature"
    )
    noise = sampling_noise + F.sum(empty_probability * psi_term(col("share"), lit(0.0)))
    return (
        bins_df.groupBy(*by, "feature", "n_new").agg(noise.alias("noise")).drop("n_new")
    )


def ks_by_group(
    baseline: DataFrame,
    new: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute the exact ``ks`` per feature between the baseline and each group of new rows.

    A group's CDF is flat between consecutive values, so the maximum difference occurs at or just
    below one of them. Each group therefore only needs to be joined to the baseline on its own values.
    When the baseline ranks are broadcast, small groups need no further shuffle after counting.
    """
    new = materialize(new.select(*map(quoted, [*by, *features])))
    cdf_diff = expr("""greatest(
            abs(n_rows_before / n_rows_overall - try_divide(n_base_before, n_base_overall)),
            abs((n_rows_before + n_rows) / n_rows_overall
                - try_divide(n_base_before + n_base, n_base_overall)))""")
    keys, result_dfs = [*by, "feature"], []
    for feature_subset, ranks_df in _split_ranks_by_join_strategy(
        _baseline_ranks(baseline, new, features), features
    ):
        small_groups_df, large_groups_df = (
            counts_df.join(ranks_df, ["feature", "value"])
            for counts_df in ranked_value_counts(new, feature_subset, by)
        )
        # A window reuses the sort order from ranking, whereas an aggregation would build a hash table.
        small_ks_df = small_groups_df.withColumn(
            "ks", F.max(cdf_diff).over(Window.partitionBy(*keys))
        ).filter("n_rows_before = 0")
        result_dfs.append(
            small_ks_df.select(*keys, col("n_rows_overall").alias("n_new"), "ks")
        )
        result_dfs.append(
            large_groups_df.groupBy(*keys).agg(
                F.sum("n_rows").alias("n_new"), F.max(cdf_diff).alias("ks")
            )
        )
    return reduce(DataFrame.unionByName, result_dfs).withColumn(
        "drifted", col("ks") > threshold
    )


def approx_ks_by_group(
    baseline: DataFrame,
    new: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Approximate :func:`ks_by_group` to within 0.003, shuffling one sketch per task, group and feature."""
    quantiles = quantile_points(col("value"), _SKETCH_POINTS)
    baseline_sketches_df = (
        unpivot_features(baseline, features)
        .groupBy("feature")
        .agg(quantiles.alias("before"))
    )
    new_sketches_df = (
        unpivot_features(new, features, by)
        .groupBy(*by, "feature")
        .agg(count("value").alias("n_new"), quantiles.alias("after"))
    )
    # The baseline has one fixed-size sketch per feature, so it is safe to broadcast.
    joined_df = new_sketches_df.join(broadcast(baseline_sketches_df), "feature", "left")
    ks_df = joined_df.select(
        *by, "feature", "n_new", ks_distance("before", "after").alias("ks")
    )
    return ks_df.withColumn("drifted", col("ks") > threshold)


def probability_drift(
    baseline: DataFrame,
    new: DataFrame,
    by: Sequence[str],
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute the PSI of ``probability`` over ten equal-width bins for each group of scored rows.

    ``positive_share`` and ``baseline_share`` are the fractions of rows predicted as class 1.
    """
    bin_index_sql = f"least(floor({_N_BINS} * probability), {_N_BINS - 1})"
    bin_shares_sql = ", ".join(
        f"try_divide(count_if({bin_index_sql} = {i}), count(*))" for i in range(_N_BINS)
    )
    agg_exprs = (
        count("*").alias("n_new"),
        expr(
            f"try_divide(count_if(probability > {DEFAULT_THRESHOLD}D), count(*)) AS positive_share"
        ),
        expr(f"array({bin_shares_sql}) AS shares"),
    )
    is_scored = col("probability").isNotNull()
    baseline_stats = baseline.filter(is_scored).agg(*agg_exprs).first()
    terms = zip_with(
        lit(baseline_stats.shares).cast("array<double>"), "shares", psi_term
    )
    psi = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return (
        new.filter(is_scored)
        .groupBy(*by)
        .agg(*agg_exprs)
        .select(
            *by,
            "n_new",
            "positive_share",
            lit(baseline_stats.positive_share).cast("double").alias("baseline_share"),
            psi.alias("psi"),
        )
        .withColumn("drifted", col("psi") > threshold)
    )


def _baseline_ranks(
    baseline: DataFrame, new: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the baseline row count ``n_base`` and its running totals for every value in either sample."""
    feature_exprs = [nan_to_null(name).alias(name) for name in features]
    baseline_values_df, new_values_df = (
        df.select(*feature_exprs, lit(weight).alias("n_base"))
        for df, weight in ((baseline, 1), (new, 0))
    )
    values_df = unpivot_features(
        baseline_values_df.unionByName(new_values_df), features, ["n_base"]
    ).filter(col("value").isNotNull())
    counts_df = values_df.groupBy("feature", "value").agg(
        F.sum("n_base").alias("n_base")
    )
    return materialize(
        running_aggregates(counts_df, ["feature"], "value", sums=["n_base"])
    )


def _split_ranks_by_join_strategy(
    ranks_df: DataFrame, features: Sequence[str]
) -> list[tuple[list[str], DataFrame]]:
    """Split the features and their ranks into a broadcast set and a shuffle set, omitting empty sets.

    The lowest-cardinality features would skew a shuffle join, so as many as fit are broadcast.
    """
    cardinalities = dict.fromkeys(features, 0) | dict(
        ranks_df.groupBy("feature").count().collect()
    )
    sorted_features = sorted(features, key=cardinalities.get)
    n_broadcast = sum(
        total <= MAX_BROADCAST_VALUES
        for total in accumulate(map(cardinalities.get, sorted_features))
    )
    broadcast_features = sorted_features[:n_broadcast]
    shuffle_features = sorted_features[n_broadcast:]
    is_broadcast = col("feature").isin(broadcast_features)
    splits = [
        (broadcast_features, broadcast(ranks_df.filter(is_broadcast))),
        (shuffle_features, ranks_df.filter(~is_broadcast)),
    ]
    return [(feature_subset, df) for feature_subset, df in splits if feature_subset]


def _bin_index(name: str, edges: Sequence[float]) -> Column:
    return expr(
        " + ".join(["0", *(f"INT({quoted(name)} > {literal(edge)})" for edge in edges)])
    )


def _union_baseline_and_new(
    baseline: DataFrame, new: DataFrame, columns: Sequence[str]
) -> DataFrame:
    baseline_df, new_df = (df.select(*map(quoted, columns)) for df in (baseline, new))
    return baseline_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )


def _cast_to_string(df: DataFrame, name: str) -> Column:
    is_float = df.schema[name].dataType.typeName() in ("float", "double")
    return (
        (nan_to_null(name) if is_float else col(quoted(name)))
        .cast("string")
        .alias(name)
    )


def _ranked_values(measurements_df: DataFrame, key: str) -> DataFrame:
    """Count each value in both samples, with running totals of all values and of non-missing values."""
    counts_df = (
        measurements_df.groupBy(key, nan_to_null("value").alias("value"))
        .agg(*map(expr, _SAMPLE_COUNT_EXPRS))
        .withColumns(
            {
                f"known_{sample}": expr(f"IF(value IS NULL, 0, n_{sample})")
                for sample in ("baseline", "new")
            }
        )
    )
    return running_aggregates(
        counts_df,
        [key],
        "value",
        sums=["n_baseline", "n_new", "known_baseline", "known_new"],
    )


def _decile_index(count_col: str, inclusive: bool = False) -> Column:
    """Return the decile index (0-9) from the count of rows below a value, or up to it if ``inclusive``.

    Two values are in the same bin exactly when their indexes match, so no bin edge lookup is needed.
    """
    cumulative_sql = (
        f"{count_col}_before + {count_col}" if inclusive else f"{count_col}_before"
    )
    return expr(
        f"least({_N_BINS - 1}, {_N_BINS} * ({cumulative_sql}) div greatest({count_col}_overall, 1))"
    )


def _psi_term_of_bin() -> Column:
    """Return an aggregate expression that computes a bin's PSI term from its value counts."""
    return psi_term(
        *(
            try_divide(F.sum(count_col), F.max(f"{count_col}_overall"))
            for count_col in ("n_baseline", "n_new")
        )
    )
