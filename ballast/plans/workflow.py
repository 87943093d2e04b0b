"""Run preprocessing, training and evaluation in order, skipping stages that are up to date."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ballast import passengers
from ballast.operators.features import Recipe
from ballast.operators.training import CANDIDATES, Candidate
from ballast.plans.evaluate import evaluate
from ballast.plans.preprocess import prepare_features
from ballast.plans.train import train
from ballast.sources import files
from ballast.sources.csv_folders import write_csv


@dataclass(frozen=True)
class OutputPaths:
    """Output paths of the workflow stages, all under one root directory."""

    root: str

    def __post_init__(self) -> None:
        if not self.root:
            raise ValueError("the workflow needs an output folder")

    @property
    def train_features(self) -> str:
        return f"{self.root}/features/train"

    @property
    def test_features(self) -> str:
        return f"{self.root}/features/test"

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def train_metrics(self) -> str:
        return f"{self.root}/train_metrics.json"

    @property
    def predictions(self) -> str:
        return f"{self.root}/predictions"

    @property
    def test_metrics(self) -> str:
        return f"{self.root}/test_metrics.json"

    @property
    def registry(self) -> str:
        return f"{self.root}/registry"

    def receipt(self, step: str) -> str:
        return f"{self.root}/receipts/{step}.json"


def run_workflow(
    spark: SparkSession,
    train_in: str,
    test_in: str,
    output_dir: str,
    model_name: str = passengers.MODEL_NAME,
    label: str = passengers.LABEL,
    *,
    recipe: Recipe = passengers.FEATURE_SPEC,
    candidates: Sequence[Candidate] = CANDIDATES,
    registry_dir: str | None = None,
    also_export: Sequence[str] = (),
    multiline: bool | None = None,
) -> list[str]:
    """Run the pipeline from raw passenger data to exported test predictions; return the stages that ran.

    Each stage reads the previous stage's output. On completion it writes a marker with its settings
    and its input and output fingerprints, and is skipped as long as all three match. Each feature
    table has its own marker, so new test data is scored without retraining.
    """
    paths = OutputPaths(output_dir.rstrip("/"))
    registry_dir = registry_dir or paths.registry
    output_dirs = (
        paths.train_features,
        paths.test_features,
        paths.model,
        paths.predictions,
    )
    files.require_disjoint_paths(
        spark,
        [*output_dirs, paths.train_metrics, paths.test_metrics],
        [train_in, test_in, registry_dir],
    )

    def preprocess_if_stale(
        step: str, source: str, target: str, keep_label: bool
    ) -> bool:
        def write_features() -> None:
            write_csv(
                prepare_features(
                    spark,
                    source,
                    label,
                    recipe,
                    keep_label=keep_label,
                    multiline=multiline,
                ),
                target,
            )

        settings = (label, recipe, multiline)
        return _run_stage_if_stale(
            spark,
            paths.receipt(step),
            write_features,
            settings=settings,
            inputs=[source],
            outputs=[target],
        )

    preprocessed = [
        preprocess_if_stale(
            "train_features", train_in, paths.train_features, keep_label=True
        ),
        preprocess_if_stale(
            "test_features", test_in, paths.test_features, keep_label=False
        ),
    ]
    train_args = (
        paths.train_features,
        paths.model,
        paths.train_metrics,
        model_name,
        registry_dir,
        label,
    )
    trained = _run_stage_if_stale(
        spark,
        paths.receipt("train"),
        lambda: train(spark, *train_args, recipe=recipe, candidates=candidates),
        settings=(model_name, registry_dir, label, recipe, tuple(candidates)),
        inputs=[paths.train_features],
        outputs=[paths.model, paths.train_metrics],
    )
    evaluate_args = (
        paths.test_features,
        paths.model,
        paths.test_metrics,
        paths.predictions,
        label,
    )
    evaluated = _run_stage_if_stale(
        spark,
        paths.receipt("evaluate"),
        lambda: evaluate(spark, *evaluate_args, recipe=recipe, also_export=also_export),
        settings=(label, recipe, tuple(also_export)),
        inputs=[paths.test_features, paths.model],
        outputs=[paths.predictions, paths.test_metrics],
    )
    stages = {"preprocess": any(preprocessed), "train": trained, "evaluate": evaluated}
    return [stage for stage, ran in stages.items() if ran]


def _run_stage_if_stale(
    spark: SparkSession,
    marker_path: str,
    run_stage: Callable[[], object],
    *,
    settings: tuple,
    inputs: list[str],
    outputs: list[str],
) -> bool:
    expected = {"settings": repr(settings), "inputs": files.fingerprint(spark, inputs)}
    marker = _read_stage_marker(spark, marker_path)
    if marker and marker == expected | {"outputs": files.fingerprint(spark, outputs)}:
        return False
    run_stage()
    files.write_json(
        spark, marker_path, expected | {"outputs": files.fingerprint(spark, outputs)}
    )
    return True


def _read_stage_marker(spark: SparkSession, path: str) -> dict | None:
    """Return the stage marker, or None if it is missing or was truncated by an interrupted write."""
    try:
        return files.read_json(spark, path) if files.exists(spark, path) else None
    except json.JSONDecodeError:
        return None
