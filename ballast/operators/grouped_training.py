"""Fit a separate logistic regression model per group, with all groups sharing the same Spark jobs.

MLlib fits one model per call, which does not scale to many groups. Here each group of up to
``MAX_ROWS_PER_TASK`` rows is fitted in a single task. Larger groups stay distributed: each Newton
step is one pass that aggregates small per-group loss statistics for all of those groups at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from ballast.functions import newton
from ballast.functions.numeric import all_finite, sigmoid
from ballast.operators.columns import LABEL
from ballast.operators.models import predicted_class
from ballast.operators.scaling import feature_stddevs, scaled_features_sql
from ballast.operators.training import LogisticLearner
from ballast.sources.workspace import materialize, materialize_with_aggregates

MAX_ROWS_PER_TASK = 200_000
# Above this limit a shuffle join is used, and adaptive query execution splits the skewed partitions.
MAX_BROADCAST_GROUPS = 100_000

_OPTIMIZER_STATE_SCHEMA = "group_no LONG, trial ARRAY<DOUBLE>, best ARRAY<DOUBLE>, best_loss DOUBLE, converged BOOLEAN"


def fit_per_group(
    df: DataFrame,
    group_col: str,
    features: Sequence[str],
    settings: LogisticLearner = LogisticLearner(),
) -> DataFrame:
    """Fit a model for each group that contains both classes.

    Returns ``group_col``, ``feature_std``, ``intercept`` and ``coefficients``. Features must be finite
    and labels must be 0 or 1. Rows with a null group key form their own group.
    """
    group_stats_df = df.groupBy(group_col).agg(
        (count("*") > MAX_ROWS_PER_TASK).alias("is_large"),
        expr(f"min({LABEL}) < max({LABEL})").alias("has_both"),
        feature_stddevs(features).alias("feature_std"),
    )
    # Use a surrogate key from here on, so later steps do not depend on the group column's type.
    numbered_df = group_stats_df.where("has_both").withColumn(
        "group_no", monotonically_increasing_id()
    )
    groups_df, metrics = materialize_with_aggregates(
        numbered_df, n_all=count("*"), n_large=count_if("is_large")
    )
    scaled_features = expr(
        f"array({', '.join(scaled_features_sql(features, 'feature_std'))})"
    )

    def build_examples(selected_groups_df: DataFrame, n_groups: int) -> DataFrame:
        joined_df = _join_on_group(
            df, _broadcast_if_small(selected_groups_df, n_groups), group_col, "inner"
        )
        return joined_df.select(
            "group_no", scaled_features.alias("x"), col(LABEL).alias("y")
        )

    n_large = metrics["n_large"]
    small_groups_df = groups_df.where("NOT is_large")
    large_groups_df = groups_df.where("is_large")
    weights_df = _fit_within_tasks(
        build_examples(small_groups_df, metrics["n_all"] - n_large), settings
    )
    if n_large:
        examples_df = materialize(build_examples(large_groups_df, n_large))
        weights_df = weights_df.unionByName(
            _fit_across_tasks(
                examples_df, large_groups_df, n_large, len(features), settings
            )
        )

    return groups_df.join(weights_df, "group_no").select(
        group_col,
        "feature_std",
        col("best")[0].alias("intercept"),
        F.slice("best", 2, len(features)).alias("coefficients"),
    )


def score_per_group(
    df: DataFrame, models: DataFrame, group_col: str, features: Sequence[str]
) -> DataFrame:
    """Score each row with its group's model from :func:`fit_per_group`. Scores are null if there is no model."""
    scaled_exprs = scaled_features_sql(features, "feature_std")
    dot_product_sql = " + ".join(
        f"coefficients[{i}] * {x}" for i, x in enumerate(scaled_exprs)
    )
    margin = when(all_finite(df, features), expr(f"intercept + ({dot_product_sql})"))
    scored_df = _join_on_group(df, models, group_col, "left").select(
        *df.columns, margin.alias("raw_score")
    )
    probability = sigmoid(col("raw_score"))
    return scored_df.withColumns(
        {"probability": probability, "prediction": predicted_class(probability)}
    )


def _join_on_group(
    df: DataFrame, groups_df: DataFrame, group_col: str, how: str
) -> DataFrame:
    join_condition: Column = col(group_col).eqNullSafe(col("_group"))
    return df.join(
        groups_df.withColumnRenamed(group_col, "_group"), join_condition, how
    )


def _broadcast_if_small(groups_df: DataFrame, n_groups: int) -> DataFrame:
    return broadcast(groups_df) if n_groups <= MAX_BROADCAST_GROUPS else groups_df


def _fit_within_tasks(examples_df: DataFrame, settings: LogisticLearner) -> DataFrame:
    max_iter = settings.max_iter
    tolerance = settings.tolerance

    def fit_group(table: pa.Table) -> pa.Table:
        weights = newton.solve(
            newton.stack_vectors(table["x"]), table["y"].to_numpy(), max_iter, tolerance
        )
        return pa.table({"group_no": table["group_no"][:1], "best": [weights]})

    return examples_df.groupBy("group_no").applyInArrow(
        fit_group, "group_no LONG, best ARRAY<DOUBLE>"
    )


def _fit_across_tasks(
    examples_df: DataFrame,
    groups_df: DataFrame,
    n_open: int,
    n_features: int,
    settings: LogisticLearner,
) -> DataFrame:
    """Run Newton's method on ``n_open`` groups, one pass per step, until all converge or ``max_iter`` is reached."""
    tolerance = settings.tolerance

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids, y = batch["group_no"].to_numpy(), batch["y"].to_numpy()
            x, trial_weights = newton.stack_vectors(batch["x"]), newton.stack_vectors(
                batch["trial"]
            )
            unique_ids = np.unique(group_ids)
            group_indices = (
                np.flatnonzero(group_ids == group_id) for group_id in unique_ids
            )
            partial_stats = [
                newton.compute_loss_stats(x[idx], y[idx], trial_weights[idx[0]])
                for idx in group_indices
            ]
            yield pa.record_batch({"group_no": unique_ids, "part": partial_stats})

    def apply_newton_step(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            updated_rows = []
            for row in batch.to_pandas().itertuples():
                state = newton.NewtonState(
                    row.trial, row.best, row.best_loss, row.converged
                )
                state = (
                    state
                    if state.converged
                    else newton.newton_step(state, row.total, tolerance)
                )
                updated_rows.append({"group_no": row.group_no, **state._asdict()})
            yield pa.RecordBatch.from_pylist(updated_rows)

    initial_state = newton.init_state(n_features)._asdict()
    states_df = groups_df.select(
        "group_no", *(lit(value).alias(name) for name, value in initial_state.items())
    )
    sums_sql = ", ".join(
        f"sum(part[{i}])" for i in range(newton.loss_stats_size(n_features))
    )
    for _ in range(settings.max_iter):
        trials_df = states_df.where("NOT converged").select("group_no", "trial")
        totals_df = (
            examples_df.join(_broadcast_if_small(trials_df, n_open), "group_no")
            .mapInArrow(compute_partial_stats, "group_no LONG, part ARRAY<DOUBLE>")
            .groupBy("group_no")
            .agg(expr(f"array({sums_sql})").alias("total"))
        )
        updated_df = states_df.join(totals_df, "group_no", "left").mapInArrow(
            apply_newton_step, _OPTIMIZER_STATE_SCHEMA
        )
        states_df, metrics = materialize_with_aggregates(
            updated_df, n_open=count_if(~col("converged"))
        )
        n_open = metrics["n_open"]
        if not n_open:
            break
    return states_df.select("group_no", "best")
