"""Tests for overwriting a model export, with a failure injected at each step."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel

from ballast.operators import models
from ballast.operators.models import load_model
from ballast.operators.training import TrainValidSplit, LogisticLearner
from ballast.passengers import FEATURES
from ballast.plans.export import export
from ballast.queries import inputs
from ballast.sources import files
from ballast.sources.versioned_folder import get_current_version_dir
from tests.support import Stop, assert_rows_equal, collect_sorted_rows, stop


@pytest.fixture(scope="module")
def published(spark, awkward_dir):
    return inputs.saved_models(spark, awkward_dir).published()


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    return LogisticLearner().fit(
        TrainValidSplit(inputs.split_passengers(spark, small_dir), FEATURES)
    )


@pytest.fixture(scope="module")
def passengers(spark, awkward_dir):
    return inputs.load_features(spark, awkward_dir, "passengers_test")


def test_failure_at_any_step_leaves_valid_outputs_and_retry_succeeds(
    spark, tmp_path, published, fitted, passengers
):
    paths = (str(tmp_path / "model"), str(tmp_path / "metrics.json"))
    previous_model = published["boosted_a"]
    original_write = type(fitted).write
    original_publish = files.StagedFile.publish

    def read_exported_algorithms() -> tuple[str, str]:
        return (
            load_model(spark, paths[0]).algorithm,
            json.loads(Path(paths[1]).read_text())["best_model"],
        )

    def write_truncated_then_fail(model, model_dir: str) -> None:
        original_write(model, model_dir)
        for path in Path(model_dir).glob("stages/*/data/*.parquet"):
            path.write_bytes(path.read_bytes()[:20])
        raise Stop

    def publish_then_fail(staged_file: files.StagedFile) -> None:
        original_publish(staged_file)
        raise Stop

    export(spark, previous_model, {"best_model": "GBT"}, *paths)
    failure_cases = [
        (type(fitted), "write", write_truncated_then_fail, ("GBT", "GBT")),
        (files, "draft_json", stop, ("GBT", "GBT")),
        (files.StagedFile, "publish", stop, ("GBT", "GBT")),
        (files.StagedFile, "publish", publish_then_fail, ("LogReg", "GBT")),
    ]
    for target, attr_name, failing_stub, expected in failure_cases:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
            patch.setattr(target, attr_name, failing_stub)
            export(spark, fitted, {"best_model": "LogReg"}, *paths)
        assert read_exported_algorithms() == expected
        assert (
            json.loads(Path(paths[0], "current.json").read_text())["metrics"][
                "best_model"
            ]
            == expected[0]
        )

    export(spark, fitted, {"best_model": "LogReg"}, *paths)
    assert read_exported_algorithms() == ("LogReg", "LogReg")
    assert_rows_equal(
        load_model(spark, paths[0]).score(passengers),
        collect_sorted_rows(fitted.score(passengers)),
        tolerance=0,
    )
    assert len(
        PipelineModel.load(get_current_version_dir(spark, paths[0])).stages
    ) == len(fitted.pipeline.stages)


@pytest.mark.parametrize("name", ["logreg_c", "forest_a", "boosted_a"])
def test_save_load_round_trip_preserves_scores(
    spark, tmp_path, published, passengers, name
):
    published[name].save(str(tmp_path))
    expected = collect_sorted_rows(published[name].score(passengers))
    assert_rows_equal(
        load_model(spark, str(tmp_path)).score(passengers), expected, tolerance=0
    )


@pytest.mark.parametrize("name", ["forest_a", "boosted_a"])
def test_small_ensembles_run_in_jvm_and_match_arrow_scores(
    published, passengers, monkeypatch, name
):
    model = replace(published[name], trees=published[name].trees[:3])
    monkeypatch.setattr(
        models, "MAX_SQL_NODES", sum(len(tree.left) for tree in model.trees)
    )
    sql_scores_df = model.score(passengers)
    monkeypatch.setattr(models, "MAX_SQL_NODES", 0)
    arrow_scores_df = model.score(passengers)
    assert [
        "Python" in df._jdf.queryExecution().toString()
        for df in (sql_scores_df, arrow_scores_df)
    ] == [False, True]
    assert_rows_equal(sql_scores_df, collect_sorted_rows(arrow_scores_df), tolerance=0)


def test_load_model_returns_none_after_failed_first_export(
    spark, tmp_path, published, monkeypatch
):
    monkeypatch.setattr(files.StagedFile, "publish", stop)
    with pytest.raises(Stop):
        published["logreg_a"].save(str(tmp_path))
    assert load_model(spark, str(tmp_path)) is None


def test_export_supersedes_externally_written_pipeline_and_metrics(
    spark, tmp_path, published, fitted
):
    fitted.pipeline.save(str(tmp_path / "model"))
    spark.range(1).coalesce(1).write.json(str(tmp_path / "with checksum"))
    metrics_file = str(next(tmp_path.glob("with checksum/part-*")))
    export(
        spark, published["forest_a"], {"id": 2}, str(tmp_path / "model"), metrics_file
    )
    assert load_model(spark, str(tmp_path / "model")).algorithm == "RandomForest"
    assert files.read_json(spark, metrics_file) == {"id": 2}


def test_wrong_output_path_raises_and_preserves_existing_files(
    spark, tmp_path, published
):
    (tmp_path / "thesis.txt").write_text("kept")
    for path in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(FileExistsError):
            published["logreg_a"].save(str(path))
    with pytest.raises(FileExistsError):
        files.write_json(spark, str(tmp_path), {})
    assert [path.read_text() for path in tmp_path.iterdir()] == ["kept"]
