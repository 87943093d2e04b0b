"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    regexp_extract_all,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ballast.llm.arrays import slice_by_size

# A word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_BROADCAST_VALUES = 1_000_000

_MAX_TASKS = 100_000
_BYTES_PER_CALL = 4 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def words(text: Column) -> Column:
    """Split a text into words. Null gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def broadcast_if_small(df: DataFrame, n_values: int) -> DataFrame:
    """Add a broadcast hint if ``n_values`` is within the broadcast limit. Otherwise a join shuffles the rows."""
    return broadcast(df) if n_values <= MAX_BROADCAST_VALUES else df


def hash_bucket(n_buckets: int | Column, *keys: str | Column) -> Column:
    """Hash the keys to a deterministic bucket in ``[0, n_buckets)``."""
    return pmod(xxhash64(*keys), lit(n_buckets))


def repartition_by_group(df: DataFrame, group_col: str, n_groups: int) -> DataFrame:
    """Assign groups to partitions round-robin, using a zero-based int group id column.

    Use this for groups that are expensive to process relative to their size. Hash partitioning would
    put several in one task and leave other tasks idle, and AQE would coalesce them by byte size.
    """
    return df.repartitionById(min(n_groups, _MAX_TASKS), group_col)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batches sent to Python to a few megabytes for jobs run in this context.

    Several copies of each batch are held off-heap, and Spark's default allows 64 MB per batch. A batch
    size already configured on the session is left unchanged.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, _BYTES_PER_CALL - _BYTES_PER_CALL // 8)
    try:
        yield
    finally:
        spark.conf.unset(_ARROW_BATCH_BYTES_KEY)


def with_computed_columns(
    df: DataFrame,
    fields: str,
    compute: Callable[..., Sequence],
    text: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns declared in the DDL string ``fields``, computed from a text column without a shuffle.

    ``compute`` receives an Arrow array with a few megabytes of whole texts (nulls replaced by empty
    strings), followed by one array per extra column. It returns one array or list per field.
    """
    schema = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def compute_udf(*inputs: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for chunk in slice_by_size(
            pc.binary_length(inputs[0]).to_numpy(), _BYTES_PER_CALL
        ):
            values = compute(*(column[chunk] for column in inputs))
            arrays = [
                pa.array(value, field.type) for value, field in zip(values, arrow_type)
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(results)

    result = compute_udf(coalesce(text, lit("")), *extra_cols)
    return df.withColumns({name: result[name] for name in schema.names})


def sample_by_label(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    *,
    per_class: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to ``per_class`` ids each for labels 0 and 1, returning ``text``, ``label`` and ``draw``.

    ``draw`` is a hash of the id. The ids with the smallest hashes are selected, so the sample is
    deterministic. Other labels and null ids are ignored, and an id with both labels counts as 1.
    """
    labels_df = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    labels_df = (
        labels_df.where(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    labels_df = labels_df.withColumn("draw", xxhash64("id"))
    negatives_df, positives_df = (
        labels_df.where(col("label") == label).orderBy("draw").limit(per_class)
        for label in (0, 1)
    )
    texts_df = docs.select(
        col(id_col).alias("id"), coalesce(text_col, lit("")).alias("text")
    )
    return texts_df.join(
        broadcast_if_small(negatives_df.union(positives_df), 6 * per_class), "id"
    ).drop("id")
