"""Tests for model selection, promotion and the registry store."""

from __future__ import annotations

import math

import pytest

from ballast.operators import promotion
from ballast.operators.selection import rank_candidates
from ballast.passengers import FEATURES
from ballast.sources.model_store import ModelNotFoundError
from ballast.sources.registry import RegistrySnapshot, RegistryStore
from ballast.sources.tables import SCHEMAS
from tests.support import assert_rows_equal, collect_sorted_rows, table, utc

ALGORITHMS = ["LogReg", "RandomForest", "GBT"]


def test_ranks_candidates_by_auc_then_f1_then_algorithm_order(spark):
    cases = {
        "RandomForest": [(0.80, 0.90), (0.85, 0.60), (0.82, 0.70)],
        "GBT": [(0.85, 0.60), (0.85, 0.60), (0.85, 0.70)],
        "LogReg": [(0.85, 0.70), (0.85, 0.70), (math.nan, 0.90)],
        "nobody": [(None, 0.9), (math.nan, 0.9), (None, 0.9)],
    }
    rows = [
        (expected_best, name, *metrics)
        for expected_best, candidate_metrics in cases.items()
        for name, metrics in zip(ALGORITHMS, candidate_metrics)
    ]
    candidates_df = table(
        spark, "contest STRING, algorithm STRING, val_auc DOUBLE, val_f1 DOUBLE", rows
    )
    ranked_df = rank_candidates(candidates_df, ALGORITHMS, ["contest"])
    best_df = ranked_df.filter("is_best").select("contest", "algorithm")
    assert_rows_equal(best_df, [(name, name) for name in ALGORITHMS])


def test_promotion_stage_transitions(spark):
    # Model name -> (existing (stage, AUC) pairs, oldest first; expected stages after a challenger with AUC 0.85).
    cases = {
        "new": ([], ["Production"]),
        "staged": ([("Staging", 0.99)], ["Staging", "Production"]),
        "worse": ([("Production", 0.80)], ["Archived", "Production"]),
        "equal": ([("Production", 0.85)], ["Production", "Staging"]),
        "better": ([("Production", 0.90)], ["Production", "Staging"]),
        "unmeasured": ([("Production", math.nan)], ["Archived", "Production"]),
        "two": (
            [("Production", 0.95), ("Production", 0.80)],
            ["Archived", "Archived", "Production"],
        ),
    }
    existing = [
        (name, n, *version)
        for name, (history, _) in cases.items()
        for n, version in enumerate(history, 1)
    ]
    versions_df = table(
        spark,
        SCHEMAS["model_versions"],
        [
            (name, n, f"{name}{n}", stage, utc(2099, 1, n))
            for name, n, stage, _ in existing
        ],
    )
    runs_df = table(
        spark,
        "run_id STRING, val_auc DOUBLE, model_dir STRING",
        [(f"{name}{n}", auc, "") for name, n, _, auc in existing],
    )
    challengers_df = table(
        spark,
        "model_name STRING, run_id STRING, val_auc DOUBLE",
        [(name, "new", 0.85) for name in cases],
    )

    changes_df = promotion.build_registry_changes(
        promotion.gate(challengers_df, versions_df, runs_df), versions_df
    ).drop("change")
    updated_df = versions_df.join(
        changes_df, ["model_name", "version_no"], "left_anti"
    ).unionByName(changes_df)
    expected = [
        (name, n, stage)
        for name, (_, stages) in cases.items()
        for n, stage in enumerate(stages, 1)
    ]
    assert_rows_equal(updated_df.select("model_name", "version_no", "stage"), expected)
    promoted_df = (
        promotion.get_champions(updated_df, runs_df)
        .filter("run_id = 'new'")
        .select("model_name")
    )
    assert_rows_equal(
        promoted_df,
        [(name,) for name, (_, stages) in cases.items() if stages[-1] == "Production"],
    )


@pytest.fixture
def folder(spark, awkward_dir, tmp_path):
    return RegistryStore.copy_of(
        RegistrySnapshot.from_tables(spark, awkward_dir, FEATURES), str(tmp_path)
    )


def test_serves_latest_production_version(folder):
    release = folder.read().production("survival_main")
    assert (release.version_no, release.model_dir, release.model.algorithm) == (
        103,
        "forest_a",
        "RandomForest",
    )
    with pytest.raises(ModelNotFoundError):
        folder.read().production("name_0")


def test_registry_path_resolves_to_absolute_path(spark):
    assert RegistryStore(spark, "some/registry/").path.startswith("file:/")
    assert RegistryStore(spark, "/some/registry/").path == "/some/registry"
