"""Streaming file sources for landing directories."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from ballast.sources import files
from ballast.sources.delivery_folder import stream_deliveries
from ballast.sources.tables import SCHEMAS, read_table, table_path, estimate_num_tasks
from ballast.sources.workspace import make_unique_path

# Limit the micro-batch size so a backlog is processed and committed incrementally.
FILES_PER_BATCH = 1_000
# A delivered CSV is often a few kilobytes, so planning and commit overhead would dominate a 1,000-file batch.
CSV_FILES_PER_BATCH = 50_000
REPLAY_BATCHES = 3


def read_table_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream the files arriving in a directory, using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.format(file_format).load(path)


def read_csv_stream(
    spark: SparkSession, path: str, files_per_batch: int = CSV_FILES_PER_BATCH
) -> DataFrame:
    """Stream CSV deliveries from a directory, one row per line. Large files are split across tasks."""
    return stream_deliveries(spark, path, files_per_batch)


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches to backfill a streaming job's output.

    A table with enough files is read in place; otherwise it is first repartitioned into the shared directory.
    More than ``n_batches`` batches are produced if a batch would otherwise exceed ``FILES_PER_BATCH``.
    """
    path = table_path(data_dir, table_name)
    df = read_table(spark, data_dir, table_name)
    n_files = len(df.inputFiles())
    if n_files < n_batches:
        n_files = n_batches * estimate_num_tasks(
            spark, files.size_in_bytes(spark, path) // n_batches
        )
        path = make_unique_path(spark, f"replay-{table_name}")
        df.repartition(n_files).write.parquet(path)
    return read_table_stream(
        spark, path, table_name, min(FILES_PER_BATCH, math.ceil(n_files / n_batches))
    )
