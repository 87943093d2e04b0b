"""Streaming sinks for append-only and keyed tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ballast.sources import files
from ballast.sources.tables import create_local_df, store

# Without watermarks, state grows with the number of distinct keys. RocksDB keeps it off-heap, and
# changelog checkpointing avoids uploading a full snapshot after each batch. Row count tracking is
# disabled because it costs a lookup per write.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Spark treats the maximum int value as unlimited.
_ARROW_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}
_ARROW_SETTINGS_LOCK = threading.Lock()
_BATCHES_FILE = "batches.json"


def get_data_path(output_dir: str) -> str:
    """Return the path of the Parquet table written by :func:`append_to_parquet`."""
    return f"{output_dir}/rows"


def append_to_parquet(
    df: DataFrame,
    output_dir: str,
    trigger_interval: str | None,
    partition_by: str | None = None,
) -> StreamingQuery:
    """Append each row to Parquet exactly once; the file sink's metadata log hides uncommitted batches."""
    writer = df.writeStream.format("parquet").option("path", get_data_path(output_dir))
    return _start(
        df,
        writer.partitionBy(partition_by) if partition_by else writer,
        output_dir,
        trigger_interval,
    )


def append_batches(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output_dir: str,
    trigger_interval: str | None,
    partition_by: str,
) -> StreamingQuery:
    """Transform each micro-batch and append the result exactly once, for transforms that read a batch twice.

    Each batch is written to its own directory, then committed by advancing the count used by :func:`read_batches`.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= _read_committed_batch_count(batch_df.sparkSession, output_dir):
            store(
                transform(batch_df),
                f"{get_data_path(output_dir)}/batch={batch_id}",
                partition_by=partition_by,
            )
            files.write_json(
                batch_df.sparkSession,
                f"{output_dir}/{_BATCHES_FILE}",
                {"n_batches": batch_id + 1},
            )

    return _start(
        df, df.writeStream.foreachBatch(write_batch), output_dir, trigger_interval
    )


def read_batches(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """Read all batches committed by :func:`append_batches`."""
    batch_dirs = [
        f"{get_data_path(output_dir)}/batch={batch_id}"
        for batch_id in range(_read_committed_batch_count(spark, output_dir))
    ]
    if not batch_dirs:
        return create_local_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", get_data_path(output_dir))
        .parquet(*batch_dirs)
        .drop("batch")
    )


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch's new or updated rows. A restart may replay a batch."""
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    return _start(df, writer, output_dir, trigger_interval)


@contextmanager
def arrow_batches_by_rows(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches by row count only. Streams started in this context keep the settings.

    Use this for streams that send only a few numbers per row to Python. To enforce a byte limit,
    Spark sums all column sizes after every row, which costs more than the rest of the transfer.
    For such narrow rows, a row limit bounds the batch size just as well.
    """
    with _ARROW_SETTINGS_LOCK:
        previous_settings = {
            key: spark.conf.get(key, None) for key in _ARROW_BATCH_SETTINGS
        }
        try:
            for key, value in _ARROW_BATCH_SETTINGS.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def _read_committed_batch_count(spark: SparkSession, output_dir: str) -> int:
    path = f"{output_dir}/{_BATCHES_FILE}"
    return files.read_json(spark, path)["n_batches"] if files.exists(spark, path) else 0


def _start(
    df: DataFrame,
    writer: DataStreamWriter,
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start the query with ``trigger_interval`` if given; otherwise process the available data and stop."""
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    conf = df.sparkSession.conf
    # A query copies the session config when it starts. Values set by the user are not overridden.
    unset_keys = [key for key in _STATE_STORE_SETTINGS if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        return writer.option("checkpointLocation", f"{output_dir}/progress").start()
    finally:
        for key in unset_keys:
            conf.unset(key)
