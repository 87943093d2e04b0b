"""Read delivered CSV files from a folder line by line, so that no file is ever loaded as a single value."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, when

from ballast.sources.line_ranges import (
    select_lines_with_position,
    choose_range_size,
    read_lines,
    clone_session,
)

RANGE_BYTES = 32 * 1024 * 1024

# Opening a file costs about as much as parsing this many bytes. Spark's 4 MB default would cap a task at 32 files.
_OPEN_COST_BYTES = 128 * 1024
# By default, Spark lists a batch's files with one task per file, up to 10,000 tasks.
_LISTING_TASKS_PER_CORE = 4


def read_deliveries(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the files in a folder as lines for :mod:`ballast.operators.deliveries`.

    A file's id is the hash of its path, and its delivery time is its modification time. Lines end
    with LF or CRLF; the last line may also end with CR. Line numbers are derived from row order
    within a task, so do not filter or shuffle the result before passing it on.
    """
    return _strip_trailing_cr(
        read_lines(
            spark, path, choose_range_size(spark, path, range_bytes), _delivered_at()
        )
    )


def stream_deliveries(
    spark: SparkSession, path: str, files_per_batch: int
) -> DataFrame:
    """Stream the same rows as :func:`read_deliveries` as files arrive.

    Each micro-batch contains whole files, and its ranges are stable across repeated reads.

    Small files are packed into shared tasks. A scan uses the config of the session that created it, so this
    one is built in a cloned session and passed through a global temp view to run in the caller's session.
    """
    n_listing_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    session = clone_session(
        spark,
        {
            "files.openCostInBytes": _OPEN_COST_BYTES,
            "sources.parallelPartitionDiscovery.parallelism": n_listing_tasks,
        },
    )
    text_df = session.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        path, lineSep="\n"
    )
    view_name = f"deliveries_{uuid.uuid4().hex}"
    _strip_trailing_cr(
        select_lines_with_position(text_df, _delivered_at())
    ).createGlobalTempView(view_name)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _delivered_at() -> Column:
    return col("_metadata.file_modification_time").alias("delivered_at")


def _strip_trailing_cr(lines: DataFrame) -> DataFrame:
    line = col("line")
    return lines.withColumn(
        "line", when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    )
