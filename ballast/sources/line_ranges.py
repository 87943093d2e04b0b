"""Read text files as lines, each tagged with the byte range that it starts in.

A task reads a range's lines in order, but has no access to the preceding ranges. State that depends on
them, such as a line number or whether a quote is open, takes two passes: the first summarizes each range,
and the second initializes each range from a prefix scan of those summaries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from ballast.sources import files
from ballast.sources.tables import MIN_SPLIT_BYTES, create_local_df
from ballast.sources.workspace import materialize

RANGE_KEY = ["file_id", "range_start"]
# Upper bound on the number of split points. Larger inputs get larger ranges instead.
MAX_SPLITS = 250_000


def choose_range_size(spark: SparkSession, path: str, max_bytes: int) -> int:
    """Choose a range size that keeps every core busy, exceeding ``max_bytes`` only to stay within ``MAX_SPLITS``."""
    n_bytes = files.size_in_bytes(spark, path)
    bytes_per_core = max(
        MIN_SPLIT_BYTES, n_bytes // spark.sparkContext.defaultParallelism
    )
    return max(min(max_bytes, bytes_per_core), math.ceil(n_bytes / MAX_SPLITS))


def clone_session(spark: SparkSession, overrides: Mapping[str, int]) -> SparkSession:
    """Create a session with the same config plus ``overrides``, whose keys omit the ``spark.sql.`` prefix."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(f"spark.sql.{key}", value)
    return session


def read_lines(
    spark: SparkSession,
    path: str,
    range_bytes: int,
    *extra_cols: Column,
    line_end: str = "\n",
    only: Column | None = None,
) -> DataFrame:
    """Read a file or folder through :func:`select_lines_with_position`, with ranges that are stable across passes.

    ``only`` is a predicate on a file's ``_metadata``. Files that do not match are not opened.

    Spark recomputes split sizes for each job from the cores available at the time. A scan uses the
    config of the session that created it, so this one gets its own session with a fixed split size.
    """
    session = clone_session(
        spark, {"files.maxPartitionBytes": range_bytes, "files.minPartitionNum": 1}
    )
    text_df = session.read.text(path, lineSep=line_end)
    lines = select_lines_with_position(
        text_df if only is None else text_df.filter(only), *extra_cols
    )
    # A union inherits the session of its left side, so this binds the result to the caller's session.
    return create_local_df(spark, [], lines.schema).union(lines)


def repartition_lines(
    lines: DataFrame, layouts_df: DataFrame, n_partitions: int
) -> DataFrame:
    """Split files that were each read by a dedicated task into line ranges, then repartition and materialize them.

    ``layouts_df`` gives each ``file_path`` its ``lines_per_range`` and maximum ``n_ranges``; the last range holds
    any overflow. It has fewer rows than there are splits. ``range_start`` is replaced with the range index.
    """
    # The lower 33 bits hold the row number within the partition.
    numbered_lines = lines.withColumn(
        "line_no", monotonically_increasing_id() % (1 << 33)
    )
    layouts_by_file_id = broadcast(
        layouts_df.select(
            xxhash64("file_path").alias("file_id"), "lines_per_range", "n_ranges"
        )
    )
    range_index = expr("least(line_no DIV lines_per_range, n_ranges - 1)")
    lines_with_range = (
        numbered_lines.join(layouts_by_file_id, "file_id")
        .withColumn("range_start", range_index)
        .select(*lines.columns, "line_no")
    )
    partition_id = (pmod("file_id", lit(n_partitions)) + col("range_start")).cast("int")
    return materialize(
        lines_with_range.repartitionById(n_partitions, partition_id)
        .sortWithinPartitions(*RANGE_KEY, "line_no")
        .drop("line_no")
    )


def select_lines_with_position(text_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``file_id`` (the path hash), ``range_start``, ``line`` and ``extra_cols`` from a text scan or stream."""
    return text_df.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("range_start"),
        col("value").alias("line"),
        *extra_cols,
    )
