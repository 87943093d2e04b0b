"""Tests for concurrent, interrupted and retried writes to a shared registry."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from ballast.operators import promotion
from ballast.sources import files
from ballast.sources.keyed_table import KeyedTable
from ballast.sources.registry import RegistryStore, Run
from ballast.sources.tables import SCHEMAS
from tests.support import assert_rows_equal, collect_sorted_rows, stop, table, utc


def make_finished_runs(spark, auc_by_job: dict[int, float]):
    """Create one finished training run per job, all with the same model name."""
    rows = [
        (f"run{n}", n, "name", "LogReg", 1, "FINISHED", utc(2025, 1, 1), auc, 0.5, "")
        for n, auc in auc_by_job.items()
    ]
    return table(spark, SCHEMAS["training_runs"], rows).coalesce(1)


def stages(registry: RegistryStore, state=None) -> list[tuple]:
    return [
        row[1:]
        for row in collect_sorted_rows(
            registry.versions.read(state).select("version_no", "run_id", "stage")
        )
    ]


@pytest.fixture
def before_commit(monkeypatch):
    """Provide a one-time hook that runs after a table's next commit is staged but before it is claimed."""

    def register_hook(table_name: str, callback) -> None:
        original_draft_json = files.draft_json
        pending_callbacks = [callback]

        def draft_json_with_hook(spark, path, record):
            staged_file = original_draft_json(spark, path, record)
            if f"{table_name}/commits" in path and pending_callbacks:
                pending_callbacks.pop()()
            return staged_file

        monkeypatch.setattr(files, "draft_json", draft_json_with_hook)

    return register_hook


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    for attempt in range(10):
        target, barrier = tmp_path / f"{attempt}.json", Barrier(6)

        def try_claim(writer_id: int) -> bool:
            staged_file = files.draft_json(spark, str(target), {"writer": writer_id})
            barrier.wait(60)
            return staged_file.claim()

        with ThreadPoolExecutor(6) as pool:
            winners = [
                writer_id
                for writer_id, succeeded in enumerate(pool.map(try_claim, range(6)))
                if succeeded
            ]
        assert winners == [json.loads(target.read_text())["writer"]]
    assert len(list(tmp_path.iterdir())) == 10


def test_claim_and_overwrite_on_non_local_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.drafts.link./mounted", tmp_path.as_uri()
    )
    target = "viewfs://drafts/mounted/record.json"
    assert [files.draft_json(spark, target, {"writer": n}).claim() for n in (1, 2)] == [
        True,
        False,
    ]
    assert files.read_json(spark, target) == {"writer": 1}
    files.write_json(spark, target, {"writer": 3})
    assert files.read_json(spark, target) == {"writer": 3}


@pytest.mark.parametrize(
    ("own_auc", "expected"),
    [(0.8, ["Production", "Staging"]), (0.9, ["Archived", "Production"])],
)
def test_commit_conflict_reevaluates_promotion_against_new_champion(
    spark, tmp_path, before_commit, own_auc, expected
):
    def register(job_id: int, auc: float):
        registry = RegistryStore(spark, str(tmp_path))
        runs_df = registry.runs.upsert(make_finished_runs(spark, {job_id: auc}))
        return registry.register(
            runs_df.select("model_name", "run_id", "val_auc")
        ).decisions.first()

    before_commit("versions", lambda: register(2, 0.8))
    decision = register(1, own_auc)
    assert (decision.version_no, decision.champion_auc, decision.stage) == (
        2,
        0.8,
        expected[1],
    )
    assert stages(RegistryStore(spark, str(tmp_path))) == list(
        zip(["run2", "run1"], expected)
    )
    assert len(list(tmp_path.glob("versions/changes/*"))) == 2


@pytest.mark.parametrize(
    ("rivals", "compacts", "n_gates"),
    [("b", False, 1), ("ba", False, 2), ("ab", True, 2)],
)
def test_promotion_is_reevaluated_only_on_conflict_for_same_model_name(
    spark, tmp_path, before_commit, monkeypatch, rivals, compacts, n_gates
):
    registry = RegistryStore(spark, str(tmp_path))
    gate_spy = Mock(wraps=promotion.gate)
    monkeypatch.setattr(promotion, "gate", gate_spy)

    def register(model_name: str, job_id: int, auc: float):
        runs_df = registry.runs.upsert(
            make_finished_runs(spark, {job_id: auc}).replace("name", model_name)
        )
        return registry.register(
            runs_df.select("model_name", "run_id", "val_auc")
        ).decisions.first()

    def simulate_concurrent_writes() -> None:
        for job_id, model_name in enumerate(rivals, 2):
            register(model_name, job_id, 0.9)
        if compacts:
            registry.versions.compact()

    before_commit("versions", simulate_concurrent_writes)
    decision = register("a", 1, 0.8)
    assert (decision.version_no, decision.stage) == (
        (2, "Staging") if "a" in rivals else (1, "Production")
    )
    assert gate_spy.call_count == len(rivals) + n_gates
    assert_rows_equal(
        registry.versions.read().filter("stage = 'Production'").select("model_name"),
        [("a",), ("b",)],
    )


def test_concurrent_jobs_get_distinct_job_ids(spark, tmp_path, before_commit):
    registry = RegistryStore(spark, str(tmp_path))

    def record_run(run_id: str) -> None:
        run = Run(run_id, "", SimpleNamespace(algorithm="LogReg"), utc(2025, 1, 1))
        registry.record_job("name", [run], [{"val_auc": 0.5, "val_f1": 0.5}])

    before_commit("runs", lambda: record_run("quick"))
    record_run("slow")
    assert_rows_equal(
        registry.runs.read().select("run_id", "job_id"), [("quick", 1), ("slow", 2)]
    )


def test_concurrent_upserts_and_compactions_lose_no_updates(
    spark, tmp_path, before_commit
):
    keyed_table = KeyedTable(
        spark, str(tmp_path / "table"), "key INT, value STRING", ["key"]
    )

    def upsert_rows(*rows) -> None:
        keyed_table.upsert(table(spark, "key INT, value STRING", rows))

    before_commit("table", lambda: upsert_rows((1, "quick"), (2, "quick")))
    upsert_rows((1, "slow"))
    before_commit("table", lambda: upsert_rows((2, "during")))
    keyed_table.compact()
    assert len(keyed_table.state().changes) == 1
    before_commit("table", lambda: (upsert_rows((3, "last")), keyed_table.compact()))
    keyed_table.compact()
    assert_rows_equal(keyed_table.read(), [(1, "slow"), (2, "during"), (3, "last")])


def test_minor_compaction_preserves_upserts_and_commit_order(
    spark, tmp_path, before_commit
):
    schema = "key INT, value STRING"
    keyed_table = KeyedTable(spark, str(tmp_path / "table"), schema, ["key"])
    keyed_table.start_with(table(spark, schema, [(0, "start"), (1, "start")]))

    def upsert_rows(*rows) -> None:
        keyed_table.upsert(table(spark, schema, rows).coalesce(1))

    upsert_rows((1, "z"))
    upsert_rows((1, "y"), (2, "y"))
    before_commit("table", lambda: upsert_rows((2, "x")))
    keyed_table.compact(max_ratio=0)
    assert len(keyed_table.state().changes) == 2
    assert_rows_equal(keyed_table.read(), [(0, "start"), (1, "y"), (2, "x")])
    before_commit("table", lambda: (upsert_rows((1, "w")), keyed_table.compact()))
    keyed_table.compact(max_ratio=0)
    assert not keyed_table.state().changes
    assert_rows_equal(keyed_table.read(), [(0, "start"), (1, "w"), (2, "x")])
