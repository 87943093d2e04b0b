"""Recommended Spark session settings for these jobs. The library also works with any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up intermediate checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each Arrow batch sent to Python has several off-heap copies, so lower the 64 MB default.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3584k",
    # Recording each Column's Python call site triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "ballast") -> SparkSession.Builder:
    """A builder that leaves the master, the resources and ``spark.checkpoint.dir`` to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)
