"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="ballast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so downstream steps do not recompute it."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_aggregates(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Call :func:`materialize` and compute named aggregates on the result, such as its row count.

    An ``Observation`` would save the second pass, but in Spark 4.1 it leaves the session unable
    to apply any MLlib model that was fitted in it.
    """
    materialized_df = materialize(df)
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialized_df, materialized_df.agg(*agg_exprs).first().asDict()
