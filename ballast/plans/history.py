"""Version history of the training feature table, for point-in-time reads of an earlier model's data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ballast import passengers
from ballast.operators.deliveries import OK, DeliverySchema
from ballast.operators.features import Recipe, featurize
from ballast.operators.history import get_snapshot_as_of, add_validity_intervals
from ballast.operators.latest import get_latest_per_key
from ballast.plans.ingest import scan_keyed_deliveries
from ballast.sources import files
from ballast.sources.keyed_table import KeyedTable
from ballast.sources.tables import store
from ballast.sources.workspace import make_unique_path

_QUARANTINE_SCHEMA = "file_id BIGINT, line_no INT, status STRING, line STRING"


class FeatureHistory:
    """An initial feature snapshot and all subsequent labeled deliveries, stored in one directory.

    Only ``valid_from`` is stored; ``valid_to`` is derived from the next version. A merge therefore
    writes its own records without reading existing ones, and late-arriving files need no rewrite of
    adjacent versions. Merges are idempotent, order-independent and safe to run concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: DeliverySchema = passengers.DELIVERY_SCHEMA,
        recipe: Recipe = passengers.FEATURE_SPEC,
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = schema
        self.recipe = recipe
        column_types = {**recipe.id_type, **recipe.feature_types, schema.label: "int"}
        columns_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in column_types.items()
        )
        self._start = KeyedTable(spark, f"{path}/start", columns_ddl, [schema.key])
        self._changes = KeyedTable(
            spark,
            f"{path}/changes",
            f"{columns_ddl}, file_id BIGINT, line_no INT, valid_from TIMESTAMP",
            keys=[schema.key, "valid_from"],
            precedence=["file_id", "line_no"],
        )
        self.quarantine = KeyedTable(
            spark, f"{path}/quarantine", _QUARANTINE_SCHEMA, ["file_id", "line_no"]
        )

    def start_with(self, features_df: DataFrame) -> None:
        """Write the initial snapshot, including duplicates and null ids, unless one already exists."""
        self._start.start_with(features_df)

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert one version per id and delivery time from the labeled files, keeping the last file and line.

        Invalid lines and lines without an id are written to the ``quarantine`` table with their raw text.
        """
        lines_df = scan_keyed_deliveries(
            deliveries, make_unique_path(self.spark, "lines"), self.layout
        )
        self.quarantine.upsert(lines_df.filter(col("status") != OK))
        labeled_df = lines_df.filter((col("status") == OK) & col("has_label"))
        versions_df = featurize(
            labeled_df,
            self.recipe,
            keep=[self.layout.label, "file_id", "line_no", "delivered_at"],
        )
        versions_df = versions_df.withColumnRenamed("delivered_at", "valid_from")
        self._changes.upsert(
            get_latest_per_key(
                versions_df, self._changes.keys, self._changes.precedence
            )
        )

    def read(self) -> DataFrame:
        """Return all versions with their ``file_id``, ``valid_from`` and ``valid_to``. A null bound is open-ended."""
        return add_validity_intervals(
            self._start.read(), self._changes.read().drop("line_no"), self.layout.key
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the feature table as of ``timestamp``, with the source ``file_id`` of each updated row."""
        snapshot_df = get_snapshot_as_of(
            self._start.read(), self._changes.read(), self.layout.key, timestamp
        )
        return snapshot_df.drop("line_no", "valid_from")

    def write_as_of(self, timestamp: datetime, features_path: str) -> DataFrame:
        """Write the :meth:`as_of` snapshot as input for the training job, and return the written table."""
        files.require_disjoint_paths(self.spark, [features_path, self.path], [])
        return store(self.as_of(timestamp), features_path)
