"""Feature scaling by standard deviation, without centering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ballast.functions.numeric import scale_by_stddev_sql
from ballast.functions.sql_text import literal, quoted


def feature_stddevs(features: Sequence[str]) -> Column:
    """Return an aggregate expression for the array of the features' sample standard deviations.

    A feature with fewer than two distinct values gets exactly 0, free of floating-point error.
    """
    stddev_exprs = (
        f"IF(min({x}) < max({x}), stddev_samp({x}), 0D)" for x in map(quoted, features)
    )
    return expr(f"array({', '.join(stddev_exprs)})")


def scaled_features_sql(
    features: Sequence[str], feature_std: Sequence[float] | str
) -> list[str]:
    """Return a SQL expression per scaled feature. ``feature_std`` is a sequence of values or an array column name."""
    if isinstance(feature_std, str):
        divisors = [f"{quoted(feature_std)}[{i}]" for i in range(len(features))]
    else:
        divisors = [literal(float(std)) for std in feature_std]
    return [
        scale_by_stddev_sql(quoted(x), std)
        for x, std in zip(features, divisors, strict=True)
    ]


def scale(
    df: DataFrame, features: Sequence[str], feature_std: Sequence[float]
) -> DataFrame:
    """Replace each feature with its scaled value."""
    scaled_exprs = scaled_features_sql(features, feature_std)
    return df.withColumns(
        {name: expr(sql) for name, sql in zip(features, scaled_exprs)}
    )
