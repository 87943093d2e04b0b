"""Value counts, exact medians and approximate percentiles of numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, posexplode

from ballast.functions.sketches import ACCURACY
from ballast.functions.sql_text import literal, quoted
from ballast.operators.running import (
    split_by_group_size,
    running_aggregates,
    running_sums_of_small_groups,
)


def unpivot_features(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    keep_partitioning: bool = False,
) -> DataFrame:
    """Unpivot features to long format (``by``, ``feature``, ``value``), converting NaN to null.

    Spark loses track of the input partitioning after ``unpivot``. Set ``keep_partitioning`` to
    preserve it by using a generator instead, which is slightly slower.
    """
    value_exprs = (
        f"nanvl(DOUBLE({quoted(name)}), NULL) AS {quoted(name)}" for name in features
    )
    wide_df = df.selectExpr(*map(quoted, by), *value_exprs)
    if keep_partitioning:
        structs_sql = ", ".join(
            f"named_struct('feature', {literal(name)}, 'value', {quoted(name)})"
            for name in features
        )
        return wide_df.selectExpr(*map(quoted, by), f"inline(array({structs_sql}))")
    return wide_df.unpivot(list(by), list(map(quoted, features)), "feature", "value")


def value_counts(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    keep_partitioning: bool = False,
) -> DataFrame:
    """Count each non-missing value, returning ``by``, ``feature``, ``value`` and ``n_rows``."""
    values_df = unpivot_features(df, features, by, keep_partitioning).filter(
        col("value").isNotNull()
    )
    return values_df.groupBy(*by, "feature", "value").agg(count("*").alias("n_rows"))


def ranked_value_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return :func:`value_counts` with ``n_rows_before`` and ``n_rows_overall``, as (small groups, large groups).

    A task sees too few rows of a small group for partial aggregation to offset unpivoting to one row
    per feature. Small groups are therefore shuffled once in wide format, then counted and ranked within
    their partitions. Large groups are aggregated before the shuffle. ``df`` is scanned several times.
    """
    small_groups_df, large_groups_df = split_by_group_size(df, by, len(features))
    small_counts_df = value_counts(
        small_groups_df, features, by, keep_partitioning=True
    )
    large_counts_df = value_counts(large_groups_df, features, by)
    return (
        running_sums_of_small_groups(
            small_counts_df, [*by, "feature"], "value", sums=["n_rows"]
        ),
        running_aggregates(large_counts_df, [*by, "feature"], "value", sums=["n_rows"]),
    )


def create_feature_names_df(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Create a single-column DataFrame of feature names, so reports can list features that have no rows."""
    values_sql = ", ".join(f"({literal(name)})" for name in features)
    return df.sparkSession.sql(f"SELECT * FROM VALUES {values_sql} AS names(feature)")


def medians(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the exact ``median`` of each ``feature`` that has at least one value.

    The built-in ``median`` collects all distinct values in one task; here they stay distributed.
    """
    ranked_df = running_aggregates(
        value_counts(df, features), ["feature"], "value", sums=["n_rows"]
    )
    is_middle_value = expr(
        "2 * n_rows_before <= n_rows_overall AND n_rows_overall <= 2 * (n_rows_before + n_rows)"
    )
    middle_values_df = ranked_df.filter(is_middle_value)
    return middle_values_df.groupBy("feature").agg(avg("value").alias("median"))


def approx_percentiles(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Estimate percentiles 1 to 99 of each feature using a quantile sketch merged across tasks.

    Each ``estimate`` is a value from the data, with a rank error of at most ``n_values / 20,000``.
    """
    quantiles_sql = ", ".join(f"{percent / 100}D" for percent in range(1, 100))
    sketches_df = (
        unpivot_features(df, features, by)
        .groupBy(*by, "feature")
        .agg(
            count("value").alias("n_values"),
            expr(f"percentile_approx(value, array({quantiles_sql}), {ACCURACY})").alias(
                "estimates"
            ),
        )
    )
    return sketches_df.select(
        "*", posexplode("estimates").alias("position", "estimate")
    ).select(
        *by,
        "feature",
        (col("position") + 1).alias("percentile"),
        "n_values",
        "estimate",
    )
