"""Skew-tolerant running sums and maxima within groups.

An ordered window processes each group in a single task. Groups above a size threshold are
instead range-partitioned into slices at quantiles of the sort column. Each slice is aggregated
independently, seeded with the aggregate of the preceding slices, so no task holds more than one
slice of any group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    first,
    lit,
    struct,
)

from ballast.sources.workspace import materialize_with_aggregates

ROWS_PER_SLICE = 250_000
# Caps the number of slice boundaries, and the rows per group in the slice totals table.
MAX_SLICES = 20_000
# Above this many large groups, skip the broadcast join that isolates them and slice every group.
MAX_BROADCAST_GROUPS = 100_000

_SAMPLES_PER_SLICE = 200


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    *,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add ``<column>_before`` and ``<column>_overall`` for each column in ``sums`` and ``maxima``.

    ``_before`` aggregates the group's preceding rows; on the first row, a sum is 0 and a maximum is
    null. ``_overall`` aggregates the entire group. Null keys form their own group. ``order_by`` must
    be numeric and not NaN; nulls sort lowest. Pre-aggregate by it so that its values are unique
    within each group.
    """
    aggregator = _RunningAggregator(
        keys, descending, dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    )
    df, total_stats = materialize_with_aggregates(df, n_rows=count("*"))
    if total_stats["n_rows"] <= ROWS_PER_SLICE:
        return aggregator.in_one_piece(df, order_by)

    group_sizes = df.groupBy(*keys).agg(count("*").alias("_size"))
    large_groups, large_stats = materialize_with_aggregates(
        group_sizes.filter(col("_size") > ROWS_PER_SLICE),
        n_groups=count("*"),
        n_rows=F.sum("_size"),
    )
    if not large_stats["n_groups"]:
        return aggregator.in_one_piece(df, order_by)
    if (
        large_stats["n_rows"] > 0.9 * total_stats["n_rows"]
        or large_stats["n_groups"] > MAX_BROADCAST_GROUPS
    ):
        return aggregator.in_slices(df, order_by, total_stats["n_rows"])

    # Wrap the join keys in a struct for a null-safe comparison.
    large_keys = broadcast(large_groups.select(struct(*keys).alias("_large")))
    large_df, small_df = (
        df.join(large_keys, struct(*keys) == col("_large"), how)
        for how in ("left_semi", "left_anti")
    )
    sliced_df = aggregator.in_slices(large_df, order_by, large_stats["n_rows"])
    return aggregator.in_one_piece(small_df, order_by).unionByName(sliced_df)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], fan_out: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of small groups, repartitioned by ``keys``, and the remaining rows, unshuffled.

    A group is small if it is no larger than an average shuffle partition and still fits in one slice
    after each row expands to ``fan_out`` rows. Output partitions target the same size, so the
    partition count scales with the data. ``df`` is scanned multiple times.
    """
    group_sizes, total_stats = materialize_with_aggregates(
        df.groupBy(*keys).agg(count("*").alias("_size")), n_rows=F.sum("_size")
    )
    n_rows = total_stats["n_rows"] or 0
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_rows = min(
        math.ceil(n_rows / n_partitions), math.ceil(ROWS_PER_SLICE / fan_out)
    )
    large_groups = group_sizes.filter(col("_size") > max_rows)
    if not n_rows or large_groups.count() > MAX_BROADCAST_GROUPS:
        return df.limit(0), df

    # Wrap the join keys in a struct for a null-safe comparison.
    large_keys = broadcast(large_groups.select(struct(*keys).alias("_large")))
    large_df, small_df = (
        df.join(large_keys, struct(*keys) == col("_large"), how)
        for how in ("left_semi", "left_anti")
    )
    return (
        small_df.repartition(min(math.ceil(n_rows / max_rows), MAX_SLICES), *keys),
        large_df,
    )


def running_sums_of_small_groups(
    df: DataFrame, keys: Sequence[str], order_by: str, sums: Sequence[str]
) -> DataFrame:
    """Compute sums like :func:`running_aggregates`, but skip its size check to preserve the input partitioning."""
    return _RunningAggregator(keys, False, dict.fromkeys(sums, F.sum)).in_one_piece(
        df, order_by
    )


def build_bucketizer(
    input_col: str, output: str, boundaries: Iterable[float]
) -> Bucketizer:
    """Build a Bucketizer that maps each value to the number of boundaries at or below it, using binary search."""
    return Bucketizer(
        splits=to_bucket_splits(boundaries), inputCol=input_col, outputCol=output
    )


def to_bucket_splits(boundaries: Iterable[float]) -> list[float]:
    """Return the sorted, distinct finite boundaries (0 if there are none), enclosed by -inf and +inf."""
    finite_boundaries = sorted(
        {float(boundary) for boundary in boundaries if math.isfinite(boundary)}
    )
    return [-math.inf, *(finite_boundaries or [0.0]), math.inf]


@dataclass(frozen=True)
class _RunningAggregator:
    keys: Sequence[str]
    descending: bool
    aggregates: Mapping[str, Callable[[str], Column]]

    def in_one_piece(self, df: DataFrame, order_by: str) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(self._ordering(order_by))
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        new_columns = {}
        for name, agg_func in self.aggregates.items():
            preceding_agg = agg_func(name).over(preceding_window)
            new_columns[f"{name}_before"] = (
                coalesce(preceding_agg, lit(0)) if agg_func is F.sum else preceding_agg
            )
            new_columns[f"{name}_overall"] = agg_func(name).over(full_window)
        return df.withColumns(new_columns)

    def in_slices(self, df: DataFrame, order_by: str, n_rows: int) -> DataFrame:
        sliced_df = build_bucketizer(
            order_by, "_slice", _estimate_slice_boundaries(df, order_by, n_rows)
        ).transform(df)
        slice_totals = sliced_df.groupBy(*self.keys, "_slice").agg(
            *(agg_func(name).alias(name) for name, agg_func in self.aggregates.items())
        )
        # Prepend a seed row to each slice that carries the aggregates of its group's preceding slices.
        seed_rows = self.in_one_piece(slice_totals, "_slice").select(
            *self.keys,
            "_slice",
            lit(False).alias("_is_data"),
            *(col(f"{name}_before").alias(name) for name in self.aggregates),
            *(f"{name}_overall" for name in self.aggregates),
        )
        seeded_df = sliced_df.withColumn("_is_data", lit(True)).unionByName(
            seed_rows, allowMissingColumns=True
        )

        window = Window.partitionBy("_slice", *self.keys).orderBy(
            "_is_data", self._ordering(order_by)
        )
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        new_columns = {}
        for name, agg_func in self.aggregates.items():
            new_columns[f"{name}_before"] = agg_func(name).over(preceding_window)
            new_columns[f"{name}_overall"] = first(f"{name}_overall").over(
                preceding_window
            )
        return (
            seeded_df.withColumns(new_columns)
            .filter("_is_data")
            .select(*df.columns, *new_columns)
        )

    def _ordering(self, column: str) -> Column:
        return desc(column) if self.descending else asc(column)


def _estimate_slice_boundaries(
    df: DataFrame, order_by: str, n_rows: int
) -> list[float]:
    """Estimate slice boundaries from a sample. They only affect load balancing, so approximate quantiles suffice."""
    n_slices = min(math.ceil(n_rows / ROWS_PER_SLICE), MAX_SLICES)
    sample_df = df.sample(min(1.0, _SAMPLES_PER_SLICE * n_slices / n_rows), seed=0)
    return sample_df.approxQuantile(
        order_by, [i / n_slices for i in range(1, n_slices)], 1 / (4 * n_slices)
    )
