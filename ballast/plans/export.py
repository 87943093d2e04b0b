"""Crash-safe export of a model and its metrics: both remain usable if the job fails at any point."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from ballast.operators.models import Model
from ballast.sources import files
from ballast.sources.versioned_folder import stage_version


@dataclass(frozen=True)
class StagedExport:
    """A model and its metrics that are fully written but not yet visible to readers."""

    model: files.StagedFile
    metrics: files.StagedFile

    def publish(self) -> None:
        """Publish with two renames. Between them, the metrics file still describes the previous model."""
        self.model.publish()
        self.metrics.publish()


def stage_export(
    spark: SparkSession,
    model: Model,
    metrics: dict[str, Any],
    export_dir: str,
    metrics_file: str,
) -> StagedExport:
    """Write a new export without publishing it, leaving the previous one active.

    If the job fails during or before staging, it can be rerun without cleanup. The directory's
    ``current.json`` holds a copy of the metrics that always matches the current model.
    """
    files.require_disjoint_paths(spark, [export_dir, metrics_file], [])
    staged_model = stage_version(spark, export_dir, model.write, metrics=metrics)
    return StagedExport(staged_model, files.draft_json(spark, metrics_file, metrics))


def export(
    spark: SparkSession,
    model: Model,
    metrics: dict[str, Any],
    export_dir: str,
    metrics_file: str,
) -> None:
    """Replace the exported model and its metrics. Readers see a complete old or new version of each."""
    stage_export(spark, model, metrics, export_dir, metrics_file).publish()
