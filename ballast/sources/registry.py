"""Model registry: model versions, their training runs, and their saved models."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ballast.operators import promotion
from ballast.operators.models import FittedPipeline, Model
from ballast.operators.selection import FINISHED
from ballast.sources import files
from ballast.sources.keyed_table import KeyedTable
from ballast.sources.model_store import ModelNotFoundError, ModelStore
from ballast.sources.tables import SCHEMAS, create_local_df, read_table
from ballast.sources.workspace import materialize


@dataclass(frozen=True)
class Release:
    """A loaded model and the version it is served as, if any."""

    version_no: int | None
    model_dir: str
    model: Model


@dataclass(frozen=True)
class RegistrySnapshot:
    """A snapshot of the registry. Read errors are never treated as "no champion"."""

    versions: DataFrame
    runs: DataFrame
    models: ModelStore

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, features: Sequence[str]
    ) -> RegistrySnapshot:
        """Read the registry from the tables in ``data_dir``."""
        return cls(
            read_table(spark, data_dir, "model_versions"),
            read_table(spark, data_dir, "training_runs"),
            ModelStore(spark, features, data_dir),
        )

    def versions_of(self, model_name: str) -> DataFrame:
        return self.versions.filter(col("model_name") == model_name)

    def newest(self, model_name: str, stage: str) -> tuple[int | None, str | None]:
        """Return the number and ``model_dir`` of a model's latest version in a stage, each None if unknown."""
        row = promotion.get_latest_in_stage(
            self.versions_of(model_name), self.runs, stage
        ).first()
        return (row.version_no, row.model_dir) if row else (None, None)

    def production(self, model_name: str) -> Release:
        """Load the Production model (champion), raising :class:`ModelNotFoundError` if none can be served."""
        version_no, model_dir = self.newest(model_name, promotion.PRODUCTION)
        if model_dir is None:
            raise ModelNotFoundError(
                f"{model_name!r} has no Production version with a known run"
            )
        return Release(version_no, model_dir, self.models.load(model_dir))


@dataclass(frozen=True)
class Run:
    """A fitted candidate whose model is saved in the registry directory."""

    run_id: str
    model_dir: str
    model: FittedPipeline
    started_at: datetime


@dataclass(frozen=True)
class Registration:
    """The promotion gate's decisions and the resulting version rows, each with its ``change``."""

    decisions: DataFrame
    changes: DataFrame


class RegistryStore:
    """An initially empty registry that supports concurrent writers.

    Writes use optimistic concurrency control: a job computes its changes from the current snapshot and
    commits only if no other job has since modified any of the same model names. Otherwise it retries.
    Every retry means another job has committed, and a stopped job leaves no locks to release.
    """

    def __init__(
        self, spark: SparkSession, path: str, models: ModelStore | None = None
    ) -> None:
        self.spark = spark
        # Runs record their model paths, which must also resolve from other working directories.
        self.path = files.to_absolute_path(spark, path).rstrip("/")
        self.models = models or ModelStore(spark)
        self.versions = KeyedTable(
            spark,
            f"{self.path}/versions",
            SCHEMAS["model_versions"],
            ["model_name", "version_no"],
        )
        self.runs = KeyedTable(
            spark, f"{self.path}/runs", SCHEMAS["training_runs"], ["run_id"]
        )

    @classmethod
    def copy_of(cls, registry: RegistrySnapshot, path: str) -> RegistryStore:
        """Create a writable copy of a snapshot. An existing registry at ``path`` is reused unchanged."""
        store = cls(registry.models.spark, path, registry.models)
        store.runs.start_with(registry.runs)
        store.versions.start_with(registry.versions)
        return store

    def read(self) -> RegistrySnapshot:
        return RegistrySnapshot(self.versions.read(), self.runs.read(), self.models)

    def save_model(self, model: FittedPipeline, started_at: datetime) -> Run:
        """Save a model under a new run id. The run is not visible until :func:`record_job` records it."""
        run_id = uuid.uuid4().hex
        run = Run(run_id, f"{self.path}/models/{run_id}", model, started_at)
        model.write(run.model_dir)
        return run

    def record_job(
        self,
        model_name: str,
        runs: Sequence[Run],
        metrics: Sequence[Mapping[str, float]],
    ) -> DataFrame:
        """Record a new job's runs in candidate order, each with its ``val_auc`` and ``val_f1``."""
        records = [
            {
                "run_id": run.run_id,
                "model_name": model_name,
                "algorithm": run.model.algorithm,
                "candidate_no": candidate_no,
                "run_status": FINISHED,
                "started_at": run.started_at,
                "val_auc": run_metrics["val_auc"],
                "val_f1": run_metrics["val_f1"],
                "model_dir": run.model_dir,
            }
            for candidate_no, (run, run_metrics) in enumerate(
                zip(runs, metrics, strict=True), start=1
            )
        ]
        new_runs_df = create_local_df(self.spark, records, self.runs.schema).coalesce(1)
        while True:
            expected_state = self.runs.state()
            job_id = (
                self.runs.read(expected_state).agg(F.max("job_id")).first()[0] or 0
            ) + 1
            committed_df = self.runs.upsert(
                new_runs_df.withColumn("job_id", lit(job_id)), if_still=expected_state
            )
            if committed_df is not None:
                return committed_df

    def register(
        self, challengers: DataFrame, order_by: str | None = None
    ) -> Registration:
        """Apply the promotion gate to recorded runs and add them as versions, skipping registered ones.

        Expects one challenger per model name, or several evaluated sequentially by the ``order_by`` column.
        New versions and any archiving caused by their promotion are committed atomically.
        """
        while True:
            expected_state = self.versions.state()
            # A run is recorded before its version, so reading runs last guarantees the champion's is included.
            versions = self.versions.read(expected_state)
            runs = self.runs.read()
            unregistered_df = challengers.join(
                versions, ["model_name", "run_id"], "left_anti"
            )
            if order_by is None:
                decisions = materialize(promotion.gate(unregistered_df, versions, runs))
            else:
                decisions = materialize(
                    promotion.gate_sequentially(
                        unregistered_df, versions, runs, order_by
                    )
                )
            changes = promotion.build_registry_changes(decisions, versions)
            if (
                self.versions.upsert(changes, if_still=expected_state, per="model_name")
                is not None
            ):
                return Registration(decisions, changes)
