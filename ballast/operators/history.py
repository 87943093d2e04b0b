"""Build a table's history (SCD Type 2) from an initial snapshot and timestamped changes.

A change replaces all rows with its key. Changes must have a non-null key and be unique by key and
``valid_from``; the initial snapshot may contain duplicate or null keys.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from ballast.operators.latest import get_latest_per_key
from ballast.operators.running import running_aggregates
from ballast.sources.workspace import materialize


def add_validity_intervals(
    initial_df: DataFrame, changes_df: DataFrame, key: str
) -> DataFrame:
    """Return all row versions with ``valid_from`` (inclusive) and ``valid_to`` (exclusive); null is unbounded.

    A version ends when the next one for its key begins. This is computed as a running minimum in
    reverse time order, so even a hot key with very many changes is not sorted in a single task.
    """
    reversed_df = changes_df.withColumn("_ago", -unix_micros("valid_from"))
    intervals_df = running_aggregates(reversed_df, [key], "_ago", maxima=["_ago"])
    intervals_df = intervals_df.select(
        *changes_df.columns, timestamp_micros(-col("_ago_before")).alias("valid_to")
    )
    return intervals_df.unionByName(
        _join_first_change(initial_df, changes_df, key), allowMissingColumns=True
    )


def get_snapshot_as_of(
    initial_df: DataFrame, changes_df: DataFrame, key: str, as_of: datetime
) -> DataFrame:
    """Return the rows valid at ``as_of``. The filter that excludes later changes is pushed down to the scan."""
    applied_changes_df = changes_df.filter(col("valid_from") <= as_of)
    unchanged_df = (
        _join_first_change(initial_df, applied_changes_df, key)
        .filter(col("valid_to").isNull())
        .drop("valid_to")
    )
    return get_latest_per_key(applied_changes_df, [key], ["valid_from"]).unionByName(
        unchanged_df, allowMissingColumns=True
    )


def _join_first_change(
    initial_df: DataFrame, changes_df: DataFrame, key: str
) -> DataFrame:
    # Materialize first: Spark only splits a skewed join key if the other side is not a direct aggregation output.
    first_changes_df = materialize(
        changes_df.groupBy(key).agg(F.min("valid_from").alias("valid_to"))
    )
    return initial_df.join(first_changes_df, key, "left")
