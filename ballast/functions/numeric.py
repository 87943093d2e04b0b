"""Numeric expressions that return the same result whether or not ANSI mode is enabled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    expr,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from ballast.functions.sql_text import quoted

# Keeps the logarithm in the population stability index (PSI) finite for empty bins.
MIN_PROPORTION = 1e-6


def nan_to_null(col_name: str) -> Column:
    """Cast the column to double and replace NaN with null.

    Spark orders NaN above every number, so a remaining NaN would compare as the largest value.
    """
    return expr(f"nanvl(DOUBLE({quoted(col_name)}), NULL)")


def all_finite(df: DataFrame, col_names: Sequence[str]) -> Column:
    """Return a predicate that is true where none of the given columns is null, NaN or infinite."""
    integral_cols = {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }
    checks = (
        (
            f"{quoted(name)} IS NOT NULL"
            if name in integral_cols
            else f"abs(DOUBLE({quoted(name)})) < DOUBLE('inf')"
        )
        for name in col_names
    )
    return expr(f"coalesce({' AND '.join(checks)}, false)")


def scale_by_stddev_sql(value: str, stddev: str) -> str:
    """Return SQL that divides a value by its standard deviation, mapping constant features to 0."""
    return f"IF({stddev} = 0, 0D, {value} / {stddev})"


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1 / (1 + exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the negative log-likelihood of the label from a margin, avoiding overflow."""
    wrong_class_margin = margin * (1 - 2 * label)
    return greatest(wrong_class_margin, lit(0.0)) + log1p(
        exp(-F.abs(wrong_class_margin))
    )


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0.0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Compute the F1 score for class 1, using a single division so that equal ratios compare as equal."""
    return divide_or_zero(2 * tp, 2 * tp + fp + fn)


def psi_term(baseline_share: Column, new_share: Column) -> Column:
    """Compute one bin's contribution to the population stability index, or null if either share is null."""
    p, q = (
        when(share < MIN_PROPORTION, MIN_PROPORTION).otherwise(share)
        for share in (baseline_share, new_share)
    )
    return (q - p) * log(q / p)
