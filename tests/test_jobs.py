"""End-to-end tests for the batch jobs, from input files to output files."""

from __future__ import annotations

import csv
import hashlib
import json
import random
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql.functions import col, lit

from ballast.cli import main
from ballast.operators.training import (
    GradientBoostingLearner,
    RandomForestLearner,
    LogisticLearner,
)
from ballast.passengers import FEATURES, MODEL_NAME, REQUEST_FIELDS
from ballast.plans.cross_validate import cross_validate
from ballast.plans.evaluate import evaluate, read_predictions, read_runs
from ballast.plans.preprocess import preprocess, read_feature_table
from ballast.plans.retrain import RetrainingPolicy, retrain_on_drift
from ballast.plans.serve import serve_requests, shadow_requests, route_requests
from ballast.plans.train import train
from ballast.plans.workflow import OutputPaths, run_workflow
from ballast.queries import jobs, training
from ballast.queries.sql import load_sql
from ballast.sources.model_store import ModelNotFoundError, ModelStore
from ballast.sources.registry import RegistrySnapshot, RegistryStore
from ballast.sources.tables import SCHEMAS, read_table, table_path
from tests.awkward_tables import HEADER, make_request_body
from tests.passenger_sides import FEATURE_COLUMNS, ReferenceSplit, prepare_test_rows
from tests.support import (
    ReferenceLogisticRegression,
    assert_matches_sql,
    assert_rows_equal,
    compute_f1,
    pairwise_auc,
    collect_sorted_rows,
    run_sql,
    table,
    utc,
)

CSV_COLUMNS = [field.name for field in REQUEST_FIELDS]
SMALL_CANDIDATES = (
    LogisticLearner(),
    RandomForestLearner(n_trees=3, max_depth=3),
    GradientBoostingLearner(n_rounds=2, max_depth=2),
)


def write_passenger_csv(path: Path, n_rows: int, without: tuple[str, ...] = ()) -> str:
    """Write a synthetic passenger CSV in which most women and few men survive."""
    rng = random.Random(n_rows)
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(
            file,
            [name for name in HEADER.split(",") if name not in without],
            extrasaction="ignore",
        )
        writer.writeheader()
        for passenger_id in range(n_rows):
            sex = rng.choice(["male", "female"])
            writer.writerow(
                {
                    "PassengerId": passenger_id,
                    "Survived": int(rng.random() < (0.8 if sex == "female" else 0.2)),
                    "Pclass": rng.randint(1, 3),
                    "Name": 'Doe, "J"',
                    "Sex": sex,
                    "Age": rng.choice(["", rng.randrange(80)]),
                    "Fare": round(rng.uniform(5, 90), 2),
                    "Embarked": rng.choice("SCQ"),
                }
            )
    return str(path)


def read_csv_header(directory: str) -> list[str]:
    return next(Path(directory).glob("*.csv")).read_text().splitlines()[0].split(",")


@pytest.fixture
def out(tmp_path) -> OutputPaths:
    return OutputPaths(str(tmp_path / "out"))


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory) -> OutputPaths:
    base_dir = tmp_path_factory.mktemp("prepared")
    out = OutputPaths(str(base_dir))
    csv_paths = write_passenger_csv(base_dir / "train.csv", 300), write_passenger_csv(
        base_dir / "test.csv", 40
    )
    preprocess(spark, *csv_paths, out.train_features, out.test_features, "Survived")
    return out


class TestPreprocess:
    def test_only_training_output_includes_label(self, prepared):
        assert read_csv_header(prepared.train_features) == [
            "PassengerId",
            *CSV_COLUMNS,
            "Survived",
        ]
        assert read_csv_header(prepared.test_features) == ["PassengerId", *CSV_COLUMNS]

    def test_preserves_lowercase_column_names(self, spark, small_dir, out):
        input_paths = (
            table_path(small_dir, name)
            for name in ("passengers_train", "passengers_test")
        )
        preprocess(spark, *input_paths, out.train_features, out.test_features)
        assert read_csv_header(out.train_features) == [
            "passenger_id",
            *FEATURES,
            "survived",
        ]

    @pytest.mark.parametrize("output", ["raw/day=1", "raw", "raw/../raw/", "link"])
    def test_rejects_output_path_that_equals_or_contains_input(
        self, spark, tmp_path, output
    ):
        source = write_passenger_csv(tmp_path / "list.csv", 5)
        raw_dir = str(tmp_path / "raw" / "day=1")
        spark.read.csv(source, header=True).write.csv(raw_dir, header=True)
        (tmp_path / "link").symlink_to(raw_dir)
        paths_before = sorted(tmp_path.rglob("*"))
        for inputs in ((raw_dir, source), (source, raw_dir)):
            with pytest.raises(FileExistsError, match="would destroy"):
                preprocess(
                    spark, *inputs, f"{tmp_path}/{output}", str(tmp_path / "test")
                )
        with pytest.raises(FileExistsError, match="would destroy"):
            preprocess(
                spark, source, source, str(tmp_path / "same"), str(tmp_path / "same")
            )
        assert sorted(tmp_path.rglob("*")) == paths_before

    def test_id_and_label_are_optional_and_rerun_overwrites_outputs(
        self, spark, tmp_path, out
    ):
        for n_rows in (9, 4):
            source = write_passenger_csv(
                tmp_path / "list.csv", n_rows, without=("PassengerId", "Survived")
            )
            preprocess(spark, source, source, out.train_features, out.test_features)
        assert read_csv_header(out.train_features) == CSV_COLUMNS
        for path in (out.train_features, out.test_features):
            assert spark.read.csv(path, header=True).count() == 4

    def test_writes_nothing_if_either_input_is_missing_columns(
        self, spark, tmp_path, out
    ):
        csv_paths = write_passenger_csv(tmp_path / "a.csv", 3), write_passenger_csv(
            tmp_path / "b.csv", 3, without=("Age", "Fare")
        )
        with pytest.raises(ValueError, match="age, fare"):
            preprocess(spark, *csv_paths, out.train_features, out.test_features)
        assert not Path(out.root).exists()


class TestTrain:
    def test_exports_and_registers_best_model_with_promotion_gate(
        self, spark, prepared, out
    ):
        def run_training(candidates):
            args = (
                prepared.train_features,
                out.model,
                out.train_metrics,
                "name",
                out.registry,
            )
            return next(
                row
                for row in train(spark, *args, candidates=candidates).collect()
                if row.is_best
            )

        registry = RegistryStore(spark, out.registry)
        baseline = run_training([GradientBoostingLearner(n_rounds=1, max_depth=0)])
        assert (baseline.val_auc, baseline.champion_auc, baseline.stage) == (
            0.5,
            None,
            "Production",
        )

        best = run_training(SMALL_CANDIDATES)
        assert (best.champion_auc, best.stage, best.n_train + best.n_valid) == (
            0.5,
            "Production",
            300,
        )
        metrics = json.loads(Path(out.train_metrics).read_text())
        assert metrics == {
            "best_model": best.algorithm,
            "val_auc": best.val_auc,
            "val_f1": best.val_f1,
        }
        runs = registry.read().runs.where("job_id = 2").collect()
        assert sorted((row.candidate_no, row.algorithm) for row in runs) == [
            (1, "LogReg"),
            (2, "RandomForest"),
            (3, "GBT"),
        ]
        assert best.val_auc == max(row.val_auc for row in runs)
        assert all(Path(row.model_dir, "metadata").exists() for row in runs)

        weak_challenger = run_training([RandomForestLearner(n_trees=1, max_depth=0)])
        assert (weak_challenger.champion_auc, weak_challenger.stage) == (
            best.val_auc,
            "Staging",
        )
        assert ModelStore(spark).load(out.model).algorithm == "RandomForest"
        stages_df = registry.read().versions.select("version_no", "stage")
        assert_rows_equal(
            stages_df, [(1, "Archived"), (2, "Production"), (3, "Staging")]
        )
        assert registry.read().production("name").model.algorithm == best.algorithm

    def test_missing_label_column_raises(self, spark, prepared, out):
        with pytest.raises(ValueError, match="no label column 'survived'"):
            train(
                spark,
                prepared.test_features,
                out.model,
                out.train_metrics,
                "name",
                out.registry,
            )

    def test_compares_default_candidates_with_registry_champion(self, spark, small_dir):
        report = {
            row.algorithm: row for row in jobs.train_job(spark, small_dir).collect()
        }
        split = ReferenceSplit.of(small_dir)
        reference_auc = split.best_metrics()[0]
        tolerance = 2 / np.sqrt(len(split.valid))
        assert report["LogReg"].val_auc == pytest.approx(reference_auc, abs=0.005)
        assert all(row.val_auc >= reference_auc - tolerance for row in report.values())
        assert {(row.n_train, row.n_valid) for row in report.values()} == {
            (len(split.train), len(split.valid))
        }

        best = max(
            report.values(),
            key=lambda row: (row.val_auc, row.val_f1, -row.candidate_no),
        )
        champions_sql = load_sql("champion_lookup")
        lookup_sql = f"SELECT champion_auc FROM ({champions_sql}) WHERE model_name = '{MODEL_NAME}'"
        [(champion_auc,)] = collect_sorted_rows(run_sql(small_dir, lookup_sql)[1])
        stage = "Production" if best.val_auc > champion_auc else "Staging"
        for row in report.values():
            assert (row.is_best, row.stage) == (
                (True, stage) if row is best else (False, None)
            )
            assert row.champion_auc == champion_auc

    def test_serves_requests_with_newly_trained_model(self, spark, small_dir):
        responses = jobs.train_and_serve_job(spark, small_dir)
        validation_sql = (
            f"SELECT * EXCLUDE (errors) FROM ({load_sql('validate_requests')})"
        )
        assert_rows_equal(
            responses.select("request_id", "accepted", *FEATURES),
            collect_sorted_rows(run_sql(small_dir, validation_sql)[1]),
        )

        responses = responses.toPandas()
        split = ReferenceSplit.of(small_dir)
        assert (
            set(responses.version_no) == {1}
            and responses.val_auc.min() >= split.best_metrics()[0] - 0.005
        )
        assert (responses.probability.isna() == responses.prediction_label.isna()).all()
        assert (responses.probability.isna() == ~responses.accepted).all()
        consistent_pdf = responses[
            responses.family_size == responses.sibsp + responses.parch + 1
        ]
        assert (
            np.corrcoef(
                consistent_pdf.probability,
                split.best_model().probability(consistent_pdf[FEATURE_COLUMNS]),
            )[0, 1]
            >= 0.7
        )
        assert (
            (consistent_pdf.prediction_label == "Survived")
            == (consistent_pdf.probability > 0.5)
        ).all()


class TestCrossValidate:
    def test_evaluates_each_fold_with_model_trained_on_other_folds(
        self, spark, prepared, out
    ):
        candidates = (
            GradientBoostingLearner(n_rounds=1, max_depth=0),
            LogisticLearner(),
        )
        paths = (prepared.train_features, out.model, out.train_metrics)
        report = cross_validate(spark, *paths, candidates=candidates).collect()

        features_pdf = read_feature_table(spark, prepared.train_features).toPandas()
        digests = (
            hashlib.md5(f"42:{key}".encode()).hexdigest()
            for key in features_pdf.passenger_id
        )
        folds = np.array([int(digest[:8], 16) % 10_000 // 2_000 for digest in digests])
        expected_pairs = [
            (algorithm, fold_no)
            for algorithm in ("GBT", "LogReg")
            for fold_no in range(5)
        ]
        assert sorted((row.algorithm, row.fold_no) for row in report) == expected_pairs
        for row in report:
            train_pdf = features_pdf[folds != row.fold_no]
            val_pdf = features_pdf[folds == row.fold_no]
            reference_probs = ReferenceLogisticRegression(
                train_pdf[FEATURE_COLUMNS], train_pdf.survived.to_numpy()
            ).probability(val_pdf[FEATURE_COLUMNS])
            assert (row.n_train, row.n_valid, row.is_best) == (
                len(train_pdf),
                len(val_pdf),
                row.algorithm == "LogReg",
            )
            assert row.val_auc == pytest.approx(
                pairwise_auc(val_pdf.survived, reference_probs) if row.is_best else 0.5,
                abs=0.005,
            )
            assert row.mean_auc == pytest.approx(
                np.mean([r.val_auc for r in report if r.is_best == row.is_best])
            )

        best = next(row for row in report if row.is_best)
        expected_metrics = {
            "best_model": "LogReg",
            "mean_auc": best.mean_auc,
            "mean_f1": best.mean_f1,
        }
        assert json.loads(Path(out.train_metrics).read_text()) == expected_metrics
        scored_pdf = (
            ModelStore(spark, FEATURES)
            .load(out.model)
            .score(read_feature_table(spark, paths[0]))
            .toPandas()
        )
        refit_probs = ReferenceLogisticRegression(
            features_pdf[FEATURE_COLUMNS], features_pdf.survived.to_numpy()
        ).probability(scored_pdf[FEATURE_COLUMNS])
        assert scored_pdf.probability.to_numpy() == pytest.approx(
            refit_probs, abs=0.001
        )

    def test_fold_with_missing_class_raises(self, spark, prepared, out):
        with pytest.raises(ValueError, match="lack a class"):
            cross_validate(
                spark, prepared.train_features, out.model, out.train_metrics, n_folds=60
            )
        assert not Path(out.root).exists()


class TestEvaluate:
    def test_reported_metrics_depend_on_label_presence(
        self, spark, prepared, awkward_dir, out
    ):
        def run_evaluation(features_path):
            models = ModelStore(spark, FEATURES, awkward_dir)
            evaluate(
                spark,
                features_path,
                "logreg_a",
                out.test_metrics,
                out.predictions,
                models=models,
            )
            n_exported = read_predictions(spark, out.predictions).count()
            return json.loads(Path(out.test_metrics).read_text()), n_exported

        metrics, n_exported = run_evaluation(prepared.train_features)
        assert (set(metrics), n_exported) == ({"test_auc", "test_f1"}, 300)
        assert run_evaluation(prepared.test_features) == ({"n_predictions": 40}, 40)
        assert read_csv_header(out.predictions) == [
            "PassengerId",
            "prediction",
            "probability_str",
        ]
        runs_df = read_runs(spark, f"{out.root}/evaluations")
        assert_rows_equal(
            runs_df.select("n_rows", "n_predictions"), [(40, 40), (300, None)]
        )

    def test_appends_runs_and_filters_by_experiment(
        self, spark, prepared, awkward_dir, out
    ):
        runs_dir = f"{out.root}/runs"
        models = ModelStore(spark, FEATURES, awkward_dir)
        assert read_runs(spark, runs_dir).isEmpty()
        paths = (prepared.test_features, "logreg_a", out.test_metrics, out.predictions)
        all_runs = [
            evaluate(spark, *paths, models=models, experiment=name, runs_dir=runs_dir)
            for name in "aba"
        ]
        # Simulate a record truncated by an interrupted write.
        Path(runs_dir, "cut.json").write_text(
            '{"experiment": "a", "run_id": "x", "n_ro'
        )
        for experiment, expected_runs in ((None, all_runs), ("a", all_runs[::2])):
            runs_df = read_runs(spark, runs_dir, experiment).where(
                "finished_at IS NOT NULL"
            )
            assert_rows_equal(
                runs_df.select("experiment", "run_id"),
                [(run["experiment"], run["run_id"]) for run in expected_runs],
            )

    def test_run_log_covers_all_saved_models(self, spark, small_dir):
        log_df = jobs.evaluation_run_log(spark, small_dir)
        assert_matches_sql(log_df.drop("run_id"), small_dir, "evaluation_metrics")
        assert log_df.select("run_id").dropna().distinct().count() == log_df.count()

    def test_predictions_cannot_overwrite_features_or_model(self, spark, prepared, out):
        for predictions_path in (prepared.test_features, out.model):
            with pytest.raises(FileExistsError, match="would destroy"):
                evaluate(
                    spark,
                    prepared.test_features,
                    out.model,
                    out.test_metrics,
                    predictions_path,
                )

    def test_scores_match_externally_trained_pipeline(self, spark, prepared, out):
        column_mapping = {field.column: field.name for field in REQUEST_FIELDS}
        train_df = read_feature_table(
            spark, prepared.train_features
        ).withColumnsRenamed(column_mapping)
        stages = [
            VectorAssembler(inputCols=list(column_mapping.values()), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            RandomForestClassifier(labelCol="survived", numTrees=2, seed=1),
        ]
        external_model = Pipeline(stages=stages).fit(train_df)
        external_model.save(out.model)

        evaluate(
            spark,
            prepared.train_features,
            out.model,
            out.test_metrics,
            out.predictions,
            n_files=1,
        )
        expected = [
            (row.passenger_id, row.probability[1])
            for row in external_model.transform(train_df).collect()
        ]
        assert_rows_equal(
            read_predictions(spark, out.predictions).select(
                "passenger_id", "probability"
            ),
            expected,
        )
        assert len(list(Path(out.predictions).glob("*.csv"))) == 1
        null_age = lit(None).cast("double")
        incomplete_df = read_feature_table(spark, prepared.test_features).withColumn(
            "age", null_age
        )
        assert (
            ModelStore(spark, FEATURES)
            .load(out.model)
            .score(incomplete_df)
            .first()
            .prediction
            is None
        )

    def test_missing_model_raises(self, spark, prepared, out):
        with pytest.raises(ModelNotFoundError):
            evaluate(
                spark,
                prepared.test_features,
                out.model,
                out.test_metrics,
                out.predictions,
            )


class TestWorkflow:
    def test_reruns_only_stale_stages(self, spark, tmp_path, out):
        csv_paths = write_passenger_csv(
            tmp_path / "train.csv", 200
        ), write_passenger_csv(tmp_path / "test.csv", 20)

        def run(candidate=LogisticLearner()):
            return run_workflow(spark, *csv_paths, out.root, candidates=[candidate])

        assert run() == ["preprocess", "train", "evaluate"]
        assert run() == []
        next(Path(out.predictions).glob("*.csv")).unlink()
        assert run() == ["evaluate"]
        assert run(LogisticLearner(max_iter=5)) == ["train", "evaluate"]
        write_passenger_csv(tmp_path / "test.csv", 25)
        assert run(LogisticLearner(max_iter=5)) == ["preprocess", "evaluate"]
        assert json.loads(Path(out.test_metrics).read_text()) == {"n_predictions": 25}

    def test_end_to_end_job_scores_raw_passengers(self, spark, awkward_dir):
        result_df = jobs.end_to_end_job(spark, awkward_dir)
        assert_rows_equal(
            result_df.select("passenger_id", *FEATURES), prepare_test_rows(awkward_dir)
        )

        scored_pdf = result_df.toPandas()
        split = ReferenceSplit.of(awkward_dir)
        assert scored_pdf.val_auc.min() >= split.best_metrics()[0] - 0.005
        assert (
            scored_pdf.probability.isna()
            == np.isinf(scored_pdf[FEATURE_COLUMNS].astype(float)).any(axis=1)
        ).all()
        scored_pdf = scored_pdf.dropna(subset="probability")
        assert (
            np.corrcoef(
                scored_pdf.probability,
                split.best_model().probability(scored_pdf[FEATURE_COLUMNS]),
            )[0, 1]
            >= 0.7
        )
        assert (scored_pdf.prediction == (scored_pdf.probability > 0.5)).all()


class TestServe:
    @pytest.fixture
    def requests(self, spark):
        # Synthetic requests; the second is deliberately invalid.
        bodies = [make_request_body(), make_request_body(Age=None)]
        return table(
            spark,
            SCHEMAS["score_requests"],
            [(i, utc(2025, 3, 1), None, body) for i, body in enumerate(bodies)],
        )

    def test_partitions_responses_by_accepted_flag(
        self, spark, awkward_dir, requests, tmp_path
    ):
        serve_requests(
            requests,
            RegistrySnapshot.from_tables(spark, awkward_dir, FEATURES),
            MODEL_NAME,
            str(tmp_path),
        )
        accepted, rejected = (
            spark.read.json(str(tmp_path / f"accepted={flag}")).first()
            for flag in ("true", "false")
        )
        assert (
            accepted.prediction_label
            == ["Did not survive", "Survived"][accepted.prediction]
        )
        assert (rejected.errors, rejected.body) == ("Age", make_request_body(Age=None))

    def test_rejected_requests_are_quarantined_with_their_bodies(
        self, spark, requests, tmp_path
    ):
        route_requests(requests, str(tmp_path))
        assert_rows_equal(
            spark.read.parquet(str(tmp_path / "accepted=true")).select("age", "body"),
            [(40.0, None)],
        )
        quarantine_df = spark.read.parquet(str(tmp_path / "accepted=false"))
        assert_rows_equal(
            quarantine_df.select("errors", "body"),
            [("Age", make_request_body(Age=None))],
        )

    def test_missing_champion_produces_no_output_or_shadow_comparison(
        self, spark, awkward_dir, requests, out
    ):
        registry = RegistrySnapshot.from_tables(spark, awkward_dir, FEATURES)
        with pytest.raises(ModelNotFoundError):
            serve_requests(requests, registry, "name_0", out.root)
        assert not Path(out.root).exists()
        assert shadow_requests(requests, registry, "name_0").isEmpty()


class TestRetrain:
    def test_challenger_training_excludes_recent_requests(self, spark, medium_dir):
        report = {
            row.role: row
            for row in training.retrain_with_outcomes(spark, medium_dir).collect()
        }
        scores_sql = (
            f"SELECT request_id, raw_score FROM ({load_sql('answered_requests')})"
        )
        sql = f"SELECT * FROM ({load_sql('labeled_requests')}) JOIN ({scores_sql}) USING (request_id)"
        labeled_pdf = run_sql(medium_dir, sql)[1].to_pandas()
        earlier_pdf, recent_pdf = (
            labeled_pdf[(labeled_pdf.received_at >= "2025-03-24") == is_recent]
            for is_recent in (False, True)
        )
        passengers_pdf = ReferenceSplit.of(medium_dir).train
        train_features = np.vstack(
            [passengers_pdf[FEATURE_COLUMNS], earlier_pdf[FEATURE_COLUMNS]]
        )
        train_labels = np.append(passengers_pdf.survived, earlier_pdf.survived)
        reference_probs = ReferenceLogisticRegression(
            train_features, train_labels
        ).probability(recent_pdf[FEATURE_COLUMNS])

        challenger = report["challenger"]
        incumbent = report["incumbent"]
        assert {(row.n_train, row.n_valid) for row in report.values()} == {
            (len(train_features), len(recent_pdf))
        }
        assert incumbent.val_auc == pytest.approx(
            pairwise_auc(recent_pdf.survived, recent_pdf.raw_score)
        )
        assert challenger.val_auc == pytest.approx(
            pairwise_auc(recent_pdf.survived, reference_probs), abs=0.005
        )
        assert challenger.val_f1 == pytest.approx(
            compute_f1(recent_pdf.survived, reference_probs), abs=0.02
        )
        assert (
            challenger.is_winner
            == (challenger.val_auc > incumbent.val_auc)
            != incumbent.is_winner
        )

    def test_retraining_requires_sustained_drift_and_respects_cooldown(self):
        drifted_days = {date(2025, 3, day) for day in (1, 2, *range(4, 15))}
        assert RetrainingPolicy().retraining_days(drifted_days) == [
            date(2025, 3, 6),
            date(2025, 3, 13),
        ]

    @pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
    def test_monitors_all_logged_traffic_regardless_of_daily_volume(
        self, spark, request, folder
    ):
        data_dir = request.getfixturevalue(folder)
        report = (
            training.drift_triggered_retraining(spark, data_dir)
            .orderBy("request_day")
            .collect()
        )
        max_psi_sql = f"SELECT request_day, max(n_new), max(psi) FROM ({load_sql('stream_drift_daily')}) GROUP BY 1"
        expected = collect_sorted_rows(run_sql(data_dir, max_psi_sql)[1])
        assert [
            (row.request_day, row.n_requests, pytest.approx(row.psi)) for row in report
        ] == expected
        assert all(
            row.n_skipped == 0 and row.drifted == (row.psi > 0.1) for row in report
        )
        assert all(
            row.excess_psi < row.psi and row.alarm == (row.excess_psi > 0.1)
            for row in report
        )
        retraining_days = RetrainingPolicy().retraining_days(
            {row.request_day for row in report if row.alarm}
        )
        assert (
            [row.request_day for row in report if row.n_train] == retraining_days != []
        )

    def test_skips_inconsistent_requests_when_configured(
        self, spark, awkward_dir, tmp_path
    ):
        requests = [
            (1, utc(2025, 4, 1), None, make_request_body()),
            (2, utc(2025, 4, 1), None, make_request_body(FamilySize=9)),
        ]
        report_row = retrain_on_drift(
            read_table(spark, awkward_dir, "passengers_train"),
            table(spark, SCHEMAS["score_requests"], requests),
            table(spark, SCHEMAS["request_outcomes"], []),
            RegistryStore.copy_of(
                RegistrySnapshot.from_tables(spark, awkward_dir, FEATURES),
                str(tmp_path / "registry"),
            ),
            MODEL_NAME,
            str(tmp_path),
            RetrainingPolicy(skip_contradictory=True),
        ).first()
        assert (report_row.n_requests, report_row.n_skipped) == (2, 1)

    def test_promotes_and_serves_better_model_after_drift(
        self, spark, awkward_dir, tmp_path
    ):
        # Synthetic traffic: fares jump on the third day, and from then on the fare determines survival.
        rng = random.Random(1)
        passengers_pdf = ReferenceSplit.of(awkward_dir).train
        requests, outcomes = [], []
        for request_id, row in enumerate(list(passengers_pdf.itertuples()) * 5):
            day = request_id // len(passengers_pdf)
            fare = rng.choice([200.0, 400.0]) if day >= 2 else row.fare
            fields = dict(
                zip(
                    json.loads(make_request_body()),
                    (getattr(row, name) for name in FEATURES),
                ),
                Fare=fare,
            )
            received_at = utc(2025, 4, 1 + day, 12)
            requests.append((request_id, received_at, None, json.dumps(fields)))
            survived = int(fare > 300) if day >= 2 else int(row.survived)
            outcomes.append((request_id, survived, received_at + timedelta(hours=1)))

        registry = RegistryStore.copy_of(
            RegistrySnapshot.from_tables(spark, awkward_dir, FEATURES),
            str(tmp_path / "registry"),
        )
        report_df = retrain_on_drift(
            read_table(spark, awkward_dir, "passengers_train"),
            table(spark, SCHEMAS["score_requests"], requests),
            table(spark, SCHEMAS["request_outcomes"], outcomes),
            registry,
            MODEL_NAME,
            str(tmp_path),
            RetrainingPolicy(threshold=0.5, drifted_days=2),
        )
        expected = [
            (False, 103, None),
            (False, 103, None),
            (True, 103, None),
            (True, 103, "Production"),
            (True, 106, None),
        ]
        assert (
            report_df.orderBy("request_day")
            .select("drifted", "version_no", "new_stage")
            .collect()
            == expected
        )
        retrain_row = report_df.where(col("new_stage").isNotNull()).first()
        assert retrain_row.challenger_auc > retrain_row.champion_auc
        assert retrain_row.n_train + retrain_row.n_valid == 5 * len(passengers_pdf)
        assert registry.read().production(MODEL_NAME).version_no == 106
        assert spark.read.parquet(str(tmp_path / "answers")).count() == len(requests)


def test_cli_end_to_end(spark, tmp_path, small_dir, out, capsys):
    csv_paths = write_passenger_csv(tmp_path / "train.csv", 200), write_passenger_csv(
        tmp_path / "test.csv", 20
    )
    main(["workflow", *csv_paths, out.root, "--algorithms", "LogReg"])
    assert "ran: preprocess, train, evaluate" in capsys.readouterr().out

    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "1.json").write_text(
        json.dumps({"request_id": 1, "body": make_request_body(Sex=0)})
    )
    for job in ("serve", "serve-stream"):
        main(
            [job, str(input_dir), out.registry, str(tmp_path / job), "--format", "json"]
        )
    assert (
        spark.read.json(str(tmp_path / "serve")).first().prediction_label == "Survived"
    )
    assert (
        spark.read.parquet(str(tmp_path / "serve-stream" / "rows"))
        .first()
        .prediction_label
        == "Survived"
    )

    main(["drift", *csv_paths, "--output", str(tmp_path / "drift")])
    main(["query", "metrics.confusion_f1", small_dir, "--output", str(tmp_path / "f1")])
    assert spark.read.parquet(str(tmp_path / "drift")).count() == len(FEATURES)
    assert "f1" in spark.read.parquet(str(tmp_path / "f1")).columns

    stats_paths = [str(tmp_path / name) for name in ("baseline", "statistics")]
    main(["baseline", csv_paths[0], stats_paths[0]])
    main(["statistics", csv_paths[1], stats_paths[1]])
    for path in csv_paths:
        Path(path).write_text("")
    main(
        ["compare-statistics", *stats_paths, "--output", str(tmp_path / "stored-drift")]
    )
    raw_drift_df, stats_drift_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("drift", "stored-drift")
    )
    assert_rows_equal(
        stats_drift_df.drop("drifted"),
        collect_sorted_rows(raw_drift_df.drop("ks", "drifted")),
    )

    main(["runs", f"{out.root}/evaluations", "--experiment", "evaluation"])
    assert "EVALUATE_ON_TEST_DATA" in capsys.readouterr().out
