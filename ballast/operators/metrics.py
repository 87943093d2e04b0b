"""Binary classification metrics, computed for any number of groups in one job.

Class 1 is the positive class. A row is included in the confusion matrix if its label and prediction
are 0 or 1, and in a curve if its label is 0 or 1 and its score is neither null nor NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    least,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from ballast.functions.numeric import f1_score, nan_to_null, log_loss, divide_or_zero
from ballast.functions.sketches import quantile_points, estimate_auc
from ballast.functions.sql_text import literal, quoted
from ballast.operators.columns import LABEL
from ballast.operators.running import running_aggregates

DEFAULT_THRESHOLD = 0.5

# Quantile points per class. Bounds the error of the estimated AUC at 1/600 + 1/10,000.
_SKETCH_POINTS = 600
_CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0)}


def confusion_metrics(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    prediction: str = "prediction",
) -> DataFrame:
    """Compute ``n_rows``, ``tp``, ``fp``, ``fn``, plus ``precision``, ``recall`` and ``f1`` (0.0 if undefined)."""
    tp, fp, fn = map(col, _CONFUSION_CELLS)
    return (
        df.groupBy(*by)
        .agg(*_confusion_counts(label, prediction))
        .withColumns(
            {
                "precision": divide_or_zero(tp, tp + fp),
                "recall": divide_or_zero(tp, tp + fn),
                "f1": f1_score(tp, fp, fn),
            }
        )
    )


def confusion_deltas(
    df: DataFrame,
    by: Sequence[str],
    label: str,
    old_label: str,
    prediction: str = "prediction",
) -> DataFrame:
    """Compute the change in ``n_labeled``, ``tp``, ``fp`` and ``fn`` when ``label`` replaces ``old_label``.

    ``old_label`` is null for rows that were previously unlabeled.
    """

    def count_cell(column: str, actual: int, predicted: int) -> Column:
        return count_if((col(column) == actual) & (col(prediction) == predicted))

    deltas = (
        (count_cell(label, *cell) - count_cell(old_label, *cell)).alias(name)
        for name, cell in _CONFUSION_CELLS.items()
    )
    return df.groupBy(*by).agg(
        (count(label) - count(old_label)).alias("n_labeled"), *deltas
    )


def roc_auc(
    df: DataFrame, by: Sequence[str] = (), label: str = LABEL, score: str = "raw_score"
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auc``, which is null if a class is absent."""
    return _aggregate_auc(_score_counts(df, by, label, score), by)


def auc_and_f1(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    score: str = "raw_score",
    prediction: str = "prediction",
    copies: str | None = None,
) -> DataFrame:
    """Compute the :func:`roc_auc` columns, ``n_rows``, the confusion counts and ``f1`` in one pass.

    ``copies`` names a frequency weight column: the number of identical rows each row represents.
    """
    counts = _score_counts(
        df,
        by,
        label,
        score,
        *_confusion_counts(label, prediction, copies),
        copies=copies,
    )
    metrics_df = _aggregate_auc(counts, by, ["n_rows", *_CONFUSION_CELLS])
    return metrics_df.withColumn("f1", f1_score(*map(col, _CONFUSION_CELLS)))


def auc_with_std_error(
    df: DataFrame, by: Sequence[str] = (), label: str = LABEL, score: str = "raw_score"
) -> DataFrame:
    """Compute :func:`roc_auc` and its ``std_error``, which is null unless each class has at least two rows.

    Uses the estimator of DeLong et al. (1988). The AUC is both the mean fraction of negatives ranked
    below a positive and the mean fraction of positives ranked above a negative. Its variance is the
    sum of the variances of these two means, and neither requires materializing the pairs.
    """
    counts = _score_counts(df, by, label, score)
    placements = running_aggregates(
        counts, by, "_score", sums=["n_positive", "n_negative"]
    ).withColumns(
        {
            "_beats": expr(
                "try_divide(n_negative_before + n_negative / 2, n_negative_overall)"
            ),
            "_beaten": expr(
                "1 - try_divide(n_positive_before + n_positive / 2, n_positive_overall)"
            ),
        }
    )

    def variance_of_mean(value: str, weight: str) -> str:
        mean, mean_square = (
            f"try_divide(sum({weight} * pow({value}, {k})), sum({weight}))"
            for k in (1, 2)
        )
        return f"try_divide(abs({mean_square} - pow({mean}, 2)), sum({weight}) - 1)"

    variance = f"{variance_of_mean('_beats', 'n_positive')} + {variance_of_mean('_beaten', 'n_negative')}"
    return placements.groupBy(*by).agg(
        *_auc_aggregates(), expr(f"sqrt({variance}) AS std_error")
    )


def approx_auc(
    df: DataFrame, by: Sequence[str] = (), label: str = LABEL, score: str = "raw_score"
) -> DataFrame:
    """Approximate :func:`roc_auc` to within 0.002 from 1,200 quantile points, without ranking the rows."""
    positive, negative = (
        when(col(label) == value, nan_to_null(score)) for value in (1, 0)
    )
    sketches = df.groupBy(*by).agg(
        count(positive).alias("n_positive"),
        count(negative).alias("n_negative"),
        quantile_points(positive, _SKETCH_POINTS).alias("positives"),
        quantile_points(negative, _SKETCH_POINTS).alias("negatives"),
    )
    auc = estimate_auc("positives", "negatives")
    return sketches.select(*by, "n_positive", "n_negative", auc.alias("auc"))


def roc_curve(
    df: DataFrame, by: Sequence[str] = (), label: str = LABEL, score: str = "raw_score"
) -> DataFrame:
    """Return one ROC point per distinct score, predicting 1 at or above that ``threshold``.

    Each point has ``tp``, ``fp``, ``fn``, ``tpr``, ``fpr`` and ``precision``. A rate is null if its
    class is absent.
    """
    valid_df = df.filter(col(label).isin(0, 1) & nan_to_null(score).isNotNull())
    cumulative_df = running_aggregates(
        _score_counts(valid_df, by, label, score),
        by,
        "_score",
        sums=["n_positive", "n_negative"],
        descending=True,
    )
    return cumulative_df.withColumns(
        {
            "tp": expr("n_positive_before + n_positive"),
            "fp": expr("n_negative_before + n_negative"),
        }
    ).selectExpr(
        *map(quoted, by),
        "_score AS threshold",
        "tp",
        "fp",
        "n_positive_overall - tp AS fn",
        "try_divide(tp, n_positive_overall) AS tpr",
        "try_divide(fp, n_negative_overall) AS fpr",
        "tp / (tp + fp) AS precision",
    )


def best_f1_threshold(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the :func:`roc_curve` point with the highest F1, and the F1 at the default threshold.

    Ties are broken by the highest threshold. Groups without positives are omitted.
    """
    points = curve.filter(col("tpr").isNotNull()).withColumn(
        "f1", f1_score(*map(col, _CONFUSION_CELLS))
    )
    threshold = col("threshold")
    default_f1 = min_by("f1", when(threshold > DEFAULT_THRESHOLD, threshold))
    best = struct(
        col("f1").alias("best_f1"), threshold.alias("best_threshold"), *_CONFUSION_CELLS
    )
    return (
        points.groupBy(*by)
        .agg(
            F.max(best).alias("best"),
            coalesce(default_f1, lit(0.0)).alias("default_f1"),
        )
        .select(
            *by,
            "best.best_threshold",
            "best.best_f1",
            "best.tp",
            "best.fp",
            "best.fn",
            "default_f1",
        )
    )


def calibration(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    probability: str = "probability",
) -> DataFrame:
    """Compute ``mean_probability`` and the observed ``positive_share`` per non-empty bin of width 0.1.

    ``calibration_error`` is the group's mean absolute difference between the two, weighted by row
    count. Only rows with a label of 0 or 1 and a probability in [0, 1] are included.
    """
    valid_df = df.filter(col(label).isin(0, 1) & col(probability).between(0, 1))
    bin_index = least(floor(10 * col(probability)), lit(9)).cast("int")
    bins = valid_df.groupBy(*by, bin_index.alias("bin_no")).agg(
        count("*").alias("n_rows"),
        avg(probability).alias("mean_probability"),
        avg(label).alias("positive_share"),
    )
    # Each window partition has at most ten rows after the aggregation.
    window = Window.partitionBy(*by)
    weighted_error = expr("n_rows * abs(mean_probability - positive_share)")
    return bins.withColumn(
        "calibration_error",
        F.sum(weighted_error).over(window) / F.sum("n_rows").over(window),
    )


def explode_segments(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Repeat each row once per grouping set, with a ``segment`` such as ``all`` or ``pclass=3,sex=null``."""

    def segment_sql(columns: Sequence[str]) -> str:
        parts = (
            f"{literal(f'{c}=')} || coalesce(STRING({quoted(c)}), 'null')"
            for c in columns
        )
        return " || ',' || ".join(parts) or "'all'"

    return df.withColumn(
        "segment", expr(f"explode(array({', '.join(map(segment_sql, grouping_sets))}))")
    )


def learning_curve(margins: DataFrame, step: str, label: str = LABEL) -> DataFrame:
    """Compute ``log_loss`` and ``f1`` per training step from each row's log-odds ``margin`` at that step.

    ``is_best`` marks the earliest step with the lowest loss.
    """
    predictions = margins.withColumn("prediction", (col("margin") > 0).cast("int"))
    step_metrics = predictions.groupBy(step).agg(
        avg(log_loss(col("margin"), col(label))).alias("log_loss"),
        *_confusion_counts(label, "prediction"),
    )
    # The unpartitioned window is safe: with one row per step, its size is bounded by the model's.
    rank = row_number().over(Window.orderBy("log_loss", step))
    f1 = f1_score(*map(col, _CONFUSION_CELLS))
    return step_metrics.select(
        step, "log_loss", f1.alias("f1"), (rank == 1).alias("is_best")
    )


def _count_if(condition: str, copies: str | None) -> Column:
    return expr(
        f"coalesce(sum(IF({condition}, {quoted(copies)}, 0)), 0)"
        if copies
        else f"count_if({condition})"
    )


def _confusion_counts(
    label: str, prediction: str, copies: str | None = None
) -> list[Column]:
    cell_counts = (
        _count_if(
            f"{quoted(label)} = {actual} AND {quoted(prediction)} = {predicted}", copies
        ).alias(cell)
        for cell, (actual, predicted) in _CONFUSION_CELLS.items()
    )
    return [_count_if("true", copies).alias("n_rows"), *cell_counts]


def _score_counts(
    df: DataFrame,
    by: Sequence[str],
    label: str,
    score: str,
    *extra_aggs: Column,
    copies: str | None = None,
) -> DataFrame:
    """Count positives and negatives per distinct score. Tied scores are pre-aggregated before the shuffle."""
    class_counts = (
        _count_if(f"{quoted(label)} = {value} AND _score IS NOT NULL", copies).alias(
            name
        )
        for name, value in (("n_positive", 1), ("n_negative", 0))
    )
    return (
        df.withColumn("_score", nan_to_null(score))
        .groupBy(*by, "_score")
        .agg(*class_counts, *extra_aggs)
    )


def _aggregate_auc(
    counts: DataFrame, by: Sequence[str], extra_sum_cols: Sequence[str] = ()
) -> DataFrame:
    cumulative_df = running_aggregates(counts, by, "_score", sums=["n_negative"])
    return cumulative_df.groupBy(*by).agg(*_auc_aggregates(extra_sum_cols))


def _auc_aggregates(extra_sum_cols: Sequence[str] = ()) -> list[Column]:
    """Build the aggregates for the totals and ``auc``. The score counts must have ``n_negative_before``."""
    # Double the Mann-Whitney U statistic so that ties (0.5 each) stay integral. Decimals avoid overflow
    # and make the sum order-independent, so candidates with equal scores get equal AUCs.
    doubled_u_statistic = "sum(CAST(n_positive AS DECIMAL(18)) * CAST(2 * n_negative_before + n_negative AS DECIMAL(18)))"
    totals = (
        f"coalesce(sum({c}), 0) AS {c}"
        for c in ("n_positive", "n_negative", *extra_sum_cols)
    )
    auc = f"try_divide(DOUBLE({doubled_u_statistic}), 2D * sum(n_positive) * sum(n_negative)) AS auc"
    return [expr(sql) for sql in (*totals, auc)]
