"""Build and compare quantile sketches, which summarize a distribution as equally weighted points.

Sketches merge across tasks, so a group of any size can be summarized without shuffling its rows. With
``m`` points, the CDF error is at most ``1 / (2m) + 1 / ACCURACY`` everywhere.
The points are actual data values, so ties and dense ranges do not reduce precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, percentile_approx

from ballast.functions.sql_text import quoted

ACCURACY = 20_000


def quantile_points(value: Column, n_points: int) -> Column:
    """Aggregate non-null values into the approximate medians of ``n_points`` equal-frequency bins."""
    probabilities = expr(
        f"array({', '.join(f'{(i + 0.5) / n_points!r}D' for i in range(n_points))})"
    )
    return percentile_approx(value, probabilities, ACCURACY)


def _merge_sketches_sql(first_col: str, second_col: str) -> str:
    """Return SQL that merges two sketches in ascending order, with ``first_col`` points sorted first on ties."""
    return (
        f"sort_array(concat("
        f"transform({quoted(first_col)}, x -> named_struct('value', x, 'step', -1)), "
        f"transform({quoted(second_col)}, x -> named_struct('value', x, 'step', 1))))"
    )


def estimate_auc(first_col: str, second_col: str) -> Column:
    """Estimate the AUC, ``P(first > second)``, from two equal-length sketches. Ties count as half."""

    def rank_sum_sql(reference_col: str, ranked_col: str) -> str:
        ranks = f"transform({_merge_sketches_sql(reference_col, ranked_col)}, (point, i) -> IF(point.step > 0, i, 0))"
        return f"aggregate({ranks}, 0L, (total, rank) -> total + rank)"

    rank_sum_diff = (
        f"{rank_sum_sql(second_col, first_col)} - {rank_sum_sql(first_col, second_col)}"
    )
    return expr(f"0.5D + ({rank_sum_diff}) / (2 * pow(size({quoted(first_col)}), 2))")


def ks_distance(first_col: str, second_col: str) -> Column:
    """Compute the Kolmogorov-Smirnov distance between two equal-length sketches."""
    return expr(f"""aggregate(
            {_merge_sketches_sql(first_col, second_col)},
            named_struct('value', DOUBLE(NULL), 'gap', 0, 'widest', 0),
            (seen, point) -> named_struct(
                'value', point.value,
                'gap', seen.gap + point.step,
                'widest', greatest(seen.widest, IF(point.value = seen.value, 0, abs(seen.gap)))),
            seen -> seen.widest / size({quoted(first_col)}))""")
