"""Test reports on small synthetic tables against hand-calculated results."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from ballast.operators.metrics import auc_with_std_error
from ballast.operators.promotion import compare_with_champions
from ballast.operators.split import VALID, assign_split_by_key
from ballast.passengers import MODEL_NAME
from ballast.queries import (
    deliveries,
    drift,
    metrics,
    preparation,
    registry,
    requests,
    scoring,
    streams,
)
from ballast.sources import model_store
from ballast.sources.tables import SCHEMAS, create_local_df, table_path
from tests.awkward_tables import HEADER, make_request_body
from tests.support import assert_rows_equal, table, utc

HIGH = 1 / (1 + math.exp(-1))
LOW = 1 / (1 + math.exp(1))


@pytest.fixture
def folder_of(spark, tmp_path):
    """Return a function that writes lists of dicts as Parquet tables. Omitted columns are null.

    A tuple of three lists is written as three files, which a stream reads as micro-batches in that order.
    """

    def write_tables(**tables: list[dict] | tuple[list[dict], ...]) -> str:
        for name, records in tables.items():
            path = table_path(str(tmp_path), name)
            if isinstance(records, list):
                create_local_df(spark, records, SCHEMAS[name]).write.parquet(path)
                continue
            for batch in records:
                create_local_df(spark, batch, SCHEMAS[name]).coalesce(1).write.parquet(
                    path, mode="append"
                )
        return str(tmp_path)

    return write_tables


def make_sex_based_model(model_dir: str, positive_sex: int) -> dict:
    """Build a logistic regression model with log-odds of 1 for `positive_sex` and -1 otherwise."""
    sign = 1.0 if positive_sex else -1.0
    weights = {
        "feature_std": [1.0] * 9,
        "intercept": -sign,
        "coefficients": [0.0, 2 * sign] + [0.0] * 7,
    }
    return {"model_dir": model_dir, "algorithm": "LogReg", **weights}


def make_request(
    request_id: int, day: int, caller_id: int | None = None, **fields: object
) -> dict:
    received_at = utc(2025, 3, day)
    return {
        "request_id": request_id,
        "received_at": received_at,
        "caller_id": caller_id,
        "body": make_request_body(**fields),
    }


def version(
    version_no: int, day: int, stage: str, run_id: str | None, name: str = MODEL_NAME
) -> dict:
    return {
        "model_name": name,
        "version_no": version_no,
        "run_id": run_id,
        "stage": stage,
        "created_at": utc(2025, 3, day),
    }


def run(
    run_id: str, job_id: int = 1, val_auc: float | None = None, **overrides: object
) -> dict:
    defaults = {
        "model_name": MODEL_NAME,
        "run_status": "FINISHED",
        "candidate_no": 1,
        "started_at": utc(2025, 3, 1),
    }
    return {
        "run_id": run_id,
        "job_id": job_id,
        "val_auc": val_auc,
        "model_dir": run_id,
        **defaults,
        **overrides,
    }


def scores(*rows: tuple) -> list[dict]:
    columns = ("pclass", "sex", "survived", "score", "prediction")
    return [
        {"model_name": "m", "algorithm": "a", **dict(zip(columns, row))} for row in rows
    ]


def files(*csv_texts: str) -> list[dict]:
    return [
        {"file_id": i, "delivered_at": utc(2025, 1, 1), "csv_text": text}
        for i, text in enumerate(csv_texts)
    ]


def term(p: float, q: float) -> float:
    p, q = max(p, 1e-6), max(q, 1e-6)
    return (q - p) * math.log(q / p)


class TestReplay:
    def test_handles_timestamp_ties_and_missing_references(self, spark, folder_of):
        data_dir = folder_of(
            score_requests=[
                make_request(day, day) for day in (1, 2, 2, 3, 4, 5, 6, 7, 8)
            ]
            + [make_request(99, 2, Age=None)],
            model_versions=[
                version(1, 2, "Archived", "men"),
                version(2, 3, "Staging", "women"),
                version(4, 4, "Production", "women"),
                version(3, 4, "Archived", "men"),
                version(5, 5, "Archived", None),
                version(6, 6, "Archived", "deleted"),
                version(7, 7, "Archived", "unsaved"),
                version(8, 8, "Archived", "remote"),
                version(9, 2, "Production", "women", name="other"),
            ],
            training_runs=[
                run("men"),
                run("women"),
                run("unsaved"),
                run("remote", model_dir="runs:/abc/model"),
            ],
            saved_models=[
                make_sex_based_model("men", 1),
                make_sex_based_model("women", 0),
            ],
        )
        expected = [
            (1, None, None, None),
            (2, 1, "men", 1),
            (3, 1, "men", 1),
            (4, 4, "women", 0),
        ]
        expected += [
            (5, 5, None, None),
            (6, 6, None, None),
            (7, 7, "unsaved", None),
            (8, 8, "runs:/abc/model", None),
        ]
        assert_rows_equal(requests.score_requests_as_of(spark, data_dir), expected)

    def test_handles_more_versions_than_model_limit(
        self, spark, folder_of, monkeypatch
    ):
        monkeypatch.setattr(model_store, "MODELS_AT_ONCE", 3)
        monkeypatch.setattr(model_store, "MAX_MODELS", 3)
        data_dir = folder_of(
            score_requests=[make_request(day, day) for day in range(1, 9)],
            model_versions=[
                version(n, min(n, 20), "Archived", f"m{n}") for n in range(1, 1200)
            ],
            training_runs=[run(f"m{n}") for n in range(1, 1200)],
            saved_models=[make_sex_based_model(f"m{n}", n % 2) for n in range(1, 8)],
        )
        expected = [(n, n, f"m{n}", n % 2 if n < 8 else None) for n in range(1, 9)]
        assert_rows_equal(requests.score_requests_as_of(spark, data_dir), expected)

    def test_returns_empty_when_all_requests_are_rejected(self, spark, folder_of):
        data_dir = folder_of(
            score_requests=[make_request(1, 1, Age=None)],
            model_versions=[],
            training_runs=[],
        )
        assert requests.score_requests_as_of(spark, data_dir).collect() == []


class TestDeliveries:
    def test_parses_balanced_quotes_and_flags_unclosed_quotes(self, spark, folder_of):
        names = [
            'Joe "Red" Smith',
            '"Red" Smith',
            '"Smith, ""Red"""',
            'Joe "Red Smith',
            '"Joe',
        ]
        lines = [HEADER, *(f"1,1,3,{name},male,30,0,0,T,8.5,,S" for name in names)]
        data_dir = folder_of(manifest_files=files("\n".join(lines)))
        assert_rows_equal(
            deliveries.csv_scan(spark, data_dir).select(
                "line_no", "status", "full_name"
            ),
            [
                (2, "ok", 'Joe "Red" Smith'),
                (3, "ok", '"Red" Smith'),
                (4, "ok", 'Smith, "Red"'),
                (5, "bad_shape", None),
                (6, "bad_shape", None),
            ],
        )

    def test_header_check(self, spark, folder_of):
        scoring_header = '"Pclass",Sex,Age,SibSp,Parch,Fare,Embarked'
        csv_files = files(
            f'{HEADER},Note "x"\n"broken',
            scoring_header,
            "",
            "Survived,pclass, Sex,Age,SibSp,Parch,Fare\r\n",
        )
        assert_rows_equal(
            deliveries.csv_header_check(spark, folder_of(manifest_files=csv_files)),
            [
                (0, 13, True, True, "", "training"),
                (1, 7, False, False, "", "scoring"),
                (
                    2,
                    0,
                    False,
                    False,
                    "Pclass,Sex,Age,SibSp,Parch,Fare,Embarked",
                    "nothing",
                ),
                (3, 7, False, True, "Pclass,Sex,Embarked", "nothing"),
            ],
        )

    def test_type_inference(self, spark, folder_of):
        header = 'a,b,b,Note "x",'
        lines = [
            header,
            "1,1,1,1,",
            '"+2",3000000000,1e3,NA,""',
            header,
            "x,x",
            '"x,x,x,x,x',
            "",
            "1,,1,1,",
        ]
        assert_rows_equal(
            deliveries.csv_infer_schema(
                spark,
                folder_of(manifest_files=files("\r\n".join(lines), "\nx", "only")),
            ),
            [
                (0, 1, "a", "int", 3, 0),
                (0, 2, "b", "bigint", 2, 1),
                (0, 3, "b", "double", 3, 0),
                (0, 4, 'Note "x"', "string", 3, 0),
                (0, 5, "", "string", 0, 3),
                (2, 1, "only", "string", 0, 0),
            ],
        )


class TestRegistry:
    def test_leaderboard(self, spark, folder_of):
        tied_runs = [
            run(f"t{n}", 1, 0.8, algorithm="A", candidate_no=n) for n in (1, 2, 3)
        ]
        april = {"started_at": utc(2025, 4, 30, 23)}
        other_runs = [
            run("w", 2, 0.9, **april),
            run("l", 2, 0.6, algorithm="A", **april),
            run("n", 2, math.nan),
        ]
        failed_job_runs = [
            run("f1", 3, 0.99, algorithm="A"),
            run("f2", 3, run_status="FAILED"),
        ]
        leaderboard_df = registry.algorithm_leaderboard(
            spark, folder_of(training_runs=tied_runs + other_runs + failed_job_runs)
        )
        expected = [
            ("A", date(2025, 3, 1), 3, 1, 0.8, 0),
            ("A", date(2025, 4, 1), 1, 0, 0.6, 0.3),
        ]
        assert_rows_equal(
            leaderboard_df, [*expected, (None, date(2025, 4, 1), 1, 1, 0.9, 0)]
        )
        assert leaderboard_df.filter("mean_gap < 0").isEmpty()

    def test_audit(self, spark, folder_of):
        versions = [
            version(1, 5, "Production", "nan"),
            version(2, 5, "Production", "good"),
            version(3, 6, "Staging", "good"),
            version(4, 6, "Staging", "better"),
            version(5, 7, "Archived", "deleted"),
            version(1, 9, "Staging", "better", name="new"),
            version(2, 1, "production", None, name="new"),
        ]
        runs = [
            run("nan", val_auc=math.nan),
            run("good", val_auc=0.8),
            run("better", val_auc=0.9),
        ]
        assert_rows_equal(
            registry.registry_audit(
                spark, folder_of(model_versions=versions, training_runs=runs)
            ),
            [
                (MODEL_NAME, 1, "extra_production", "Production"),
                (MODEL_NAME, 1, "missing_auc", "Production"),
                (MODEL_NAME, 4, "staged_above_champion", "Staging"),
                (MODEL_NAME, 5, "missing_run", "Archived"),
                ("new", 2, "missing_run", "production"),
                ("new", 2, "no_champion", "production"),
            ],
        )

    def test_promotion_replay(self, spark, folder_of):
        runs = [
            run(f"r{job_id}", job_id, auc)
            for job_id, auc in enumerate([0.7, 0.7, None, 0.6, 0.9, 0.9])
        ]
        assert_rows_equal(
            registry.promotion_replay(spark, folder_of(training_runs=runs)).drop(
                "model_name", "run_id"
            ),
            [
                (0, 1, 0.7, None, True, "Archived"),
                (1, 2, 0.7, 0.7, False, "Staging"),
                (3, 3, 0.6, 0.7, False, "Staging"),
                (4, 4, 0.9, 0.7, True, "Production"),
                (5, 5, 0.9, 0.9, False, "Staging"),
            ],
        )

    def test_small_zero_variance_sample_is_inconclusive(self, spark):
        def make_sample(name, n_per_class, score_gap):
            return [
                (name, label, score_gap * label)
                for label in (0, 1)
                for _ in range(n_per_class)
            ]

        rows = (
            make_sample("few", 8, 1.0)
            + make_sample("many", 800, 1.0)
            + make_sample("constant", 2, 0.0)
            + make_sample("flat", 800, 0.0)
        )
        rows += make_sample("single", 1, 1.0) + make_sample("unregistered", 8, 1.0)
        auc_df = auc_with_std_error(
            table(spark, "model_name STRING, label INT, raw_score DOUBLE", rows),
            ["model_name"],
        )
        versions = [
            version(1, 1, "Production", "r", name)
            for name in ("few", "many", "constant", "flat", "single")
        ]
        comparison_df = compare_with_champions(
            auc_df,
            create_local_df(spark, versions, SCHEMAS["model_versions"]),
            create_local_df(spark, [run("r", val_auc=0.8)], SCHEMAS["training_runs"]),
        )
        verdicts = {
            "few": "unclear",
            "many": "better",
            "constant": "unclear",
            "flat": "worse",
        }
        assert_rows_equal(
            comparison_df.select("model_name", "verdict"),
            (verdicts | {"single": None, "unregistered": None}).items(),
        )
        expected_noise = 1.96 * math.sqrt(
            0.8 * 0.2 * (1 + 7 * (0.2 / 1.2 + 0.8 / 1.8)) / 64
        )
        assert comparison_df.filter(
            "model_name = 'few'"
        ).first().noise == pytest.approx(expected_noise)

    def test_small_champion_validation_set_is_inconclusive(self, spark):
        splits = {"few": (16, 8), "many": (16_000, 8000), "one class": (16, 16)}
        auc_schema = "model_name STRING, auc DOUBLE, std_error DOUBLE, n_positive LONG, n_negative LONG"
        comparison_df = compare_with_champions(
            table(
                spark, auc_schema, [(name, 0.9, 0.01, 5000, 5000) for name in splits]
            ),
            create_local_df(
                spark,
                [version(1, 1, "Production", name, name) for name in splits],
                SCHEMAS["model_versions"],
            ),
            create_local_df(
                spark,
                [run(name, n, 0.8) for n, name in enumerate(splits)],
                SCHEMAS["training_runs"],
            ),
            table(
                spark,
                SCHEMAS["training_splits"],
                [(n, 0, *sizes) for n, sizes in enumerate(splits.values())],
            ),
        )
        variance = 0.8 * 0.2 * (1 + 7 * (0.2 / 1.2 + 0.8 / 1.8)) / 64
        assert_rows_equal(
            comparison_df.filter("model_name != 'many'").select(
                "champion_error", "noise", "verdict"
            ),
            [
                (math.sqrt(variance), 1.96 * math.sqrt(variance + 0.01**2), "unclear"),
                (None, 0.0196, "better"),
            ],
        )
        assert comparison_df.filter("model_name = 'many'").first().verdict == "better"


class TestMetrics:
    def test_segments(self, spark, folder_of):
        rows = scores(
            (1, 0, 1, 0.9, 1.0),
            (1, 0, 0, 0.9, 1.0),
            (None, 0, 0, 0.2, 0.0),
            (None, 0, None, 0.5, 1.0),
        )
        assert_rows_equal(
            metrics.segment_metrics(spark, folder_of(holdout_scores=rows)).drop(
                "model_name", "algorithm"
            ),
            [
                *((name, 4, 0.75, 2 / 3) for name in ("all", "sex=0")),
                *((name, 2, 0.5, 2 / 3) for name in ("pclass=1", "pclass=1,sex=0")),
                *(
                    (name, 2, None, 0.0)
                    for name in ("pclass=null", "pclass=null,sex=0")
                ),
            ],
        )

    def test_calibration(self, spark, folder_of):
        labeled_scores = [
            (1, 1.0),
            (0, 0.9),
            (0, 0.1),
            (2, 0.1),
            (None, 0.1),
            (1, math.nan),
            (1, 1.5),
        ]
        data_dir = folder_of(
            holdout_scores=scores(
                *((1, 0, label, score, 0.0) for label, score in labeled_scores)
            )
        )
        calibration_error = (0.1 + 2 * 0.45) / 3
        assert_rows_equal(
            metrics.calibration_report(spark, data_dir).drop("model_name", "algorithm"),
            [(1, 1, 0.1, 0.0, calibration_error), (9, 2, 0.95, 0.5, calibration_error)],
        )

    def test_missing_column_affects_metrics_only_if_model_uses_it(
        self, spark, folder_of
    ):
        data_dir = folder_of(
            passengers_train=[
                {"passenger_id": i, "sex": sex, "survived": int(sex == "female")}
                for i in range(50)
                for sex in ("female", "male")
            ],
            model_versions=[version(1, 1, "Production", "women")],
            training_runs=[run("women")],
            saved_models=[make_sex_based_model("women", 0)],
        )
        impact_df = scoring.missing_column_impact(spark, data_dir)
        no_impact_columns = (
            None,
            "pclass",
            "age",
            "sibsp",
            "parch",
            "fare",
            "embarked",
        )
        assert_rows_equal(
            impact_df.selectExpr(
                "missing_column", "n_predicted_positive / n_rows", "auc", "f1"
            ),
            [
                ("sex", 1.0, 0.5, 2 / 3),
                *((name, 0.5, 1.0, 1.0) for name in no_impact_columns),
            ],
        )


class TestDrift:
    def test_by_caller(self, spark, folder_of):
        data_dir = folder_of(
            passengers_train=[{"age": age} for age in (10.0, 20.0, None, 40.0)],
            score_requests=[
                *(
                    make_request(i, 1, 7, Age=age)
                    for i, age in enumerate((10, 20, 28, 40))
                ),
                *[make_request(10, 1, Age=20)] * 2,
                make_request(11, 1, Age=50),
                make_request(12, 1, 8, Age="old"),
            ],
        )
        age_drift_df = drift.drift_by_caller(spark, data_dir).filter("feature = 'age'")
        assert_rows_equal(
            age_drift_df, [(7, "age", 4, 0.0, False), (None, "age", 2, 0.5, True)]
        )

    def test_raw_histograms(self, spark, folder_of):
        data_dir = folder_of(
            passengers_train=[
                {"age": 10.0, "sex": "male"},
                {"age": 20.0, "sex": "male"},
            ],
            passengers_test=[
                {"age": age, "sex": sex}
                for age, sex in ((10.0, "male"), (math.nan, "Male"))
            ],
        )
        bins_df = drift.drift_raw_histograms(spark, data_dir).filter(
            "column_name IN ('age', 'sex', 'fare')"
        )
        age_psi = 2 * term(0.5, 0)
        sex_psi = term(1, 0.5) + term(0, 0.5)
        assert_rows_equal(
            bins_df,
            [
                ("age", "bin=0", 1, 1, 0.0, age_psi, True),
                ("age", "bin=1", 1, 0, term(0.5, 0), age_psi, True),
                ("age", "missing", 0, 1, term(0, 0.5), age_psi, True),
                ("sex", "value=male", 2, 1, term(1, 0.5), sex_psi, True),
                ("sex", "value=Male", 0, 1, term(0, 0.5), sex_psi, True),
                ("fare", "missing", 2, 2, 0.0, 0.0, False),
            ],
        )

    def test_daily_prediction_drift(self, spark, folder_of):
        data_dir = folder_of(
            passengers_train=[
                {"sex": "male"},
                {"sex": "female"},
                {"sex": "male", "age": math.inf},
            ],
            score_requests=[
                make_request(1, 1, Sex=1),
                make_request(2, 1, Sex=0),
                *[make_request(3, 2, Sex=1)] * 2,
            ],
            saved_models=[make_sex_based_model("logreg_b", 1)],
        )
        assert_rows_equal(
            drift.prediction_drift_daily(spark, data_dir),
            [
                (date(2025, 3, 1), 2, 0.5, 0.5, 0.0, False),
                (date(2025, 3, 2), 1, 1.0, 0.5, term(0.5, 1) + term(0.5, 0), True),
            ],
        )


class TestRequests:
    def test_error_report(self, spark, folder_of):
        request_log = [
            *[make_request(1, 1, Age=None, Sex="x")] * 2,
            make_request(2, 3, Age=""),
            make_request(3, 9),
            make_request(4, 1, 5),
        ]
        request_log += [make_request(5, 2) | {"body": None}]
        days = {day: datetime(2025, 3, day) for day in (1, 2, 3)}
        assert_rows_equal(
            requests.request_error_report(spark, folder_of(score_requests=request_log)),
            [
                (None, "Age", 2, 4, 0.5, days[1], days[3]),
                (None, "Sex", 1, 4, 0.25, days[1], days[1]),
                (None, "body", 1, 4, 0.25, days[2], days[2]),
            ],
        )

    def test_consistency_audit(self, spark, folder_of):
        request_log = [
            make_request(1, 1),
            *[make_request(2, 1, FamilySize=1, IsAlone=1)] * 2,
            make_request(3, 1, Embarked=3),
        ]
        request_log += [
            make_request(4, 1, 5, SibSp=2**31 - 1, Sex=-1),
            make_request(5, 1, 6, Age=None),
        ]
        audit_df = requests.request_consistency_audit(
            spark, folder_of(score_requests=request_log)
        )
        assert_rows_equal(audit_df, [(None, 3, 1, 1, 1, 2), (5, 1, 1, 0, 1, 1)])

    def test_shadow_scores(self, spark, folder_of):
        data_dir = folder_of(
            score_requests=[
                make_request(1, 1, Sex=1),
                *[make_request(2, 1, Sex=1)] * 2,
                make_request(3, 1, Sex=0),
            ],
            model_versions=[
                version(1, 1, "Production", "men"),
                version(2, 2, "Staging", "men"),
                version(3, 2, "Staging", "women"),
            ],
            training_runs=[run("men"), run("women")],
            saved_models=[
                make_sex_based_model("men", 1),
                make_sex_based_model("women", 0),
            ],
        )
        assert_rows_equal(
            requests.shadow_score_requests(spark, data_dir),
            [(date(2025, 3, 1), 3, 2, 1, 3, HIGH - LOW)],
        )


class TestPassengers:
    def test_default_fills(self, spark, folder_of):
        valid_row = {
            "pclass": 1,
            "sex": "male",
            "age": 1.0,
            "sibsp": 0,
            "parch": 0,
            "fare": 1.0,
            "embarked": "S",
        }
        invalid_row = valid_row | {"sex": "Male", "age": math.nan, "embarked": ""}
        data_dir = folder_of(
            passengers_train=[valid_row, invalid_row, invalid_row, {}],
            passengers_test=[],
        )
        fill_counts = dict.fromkeys(valid_row, (1, 0)) | {
            "sex": (1, 2),
            "age": (3, 0),
            "embarked": (1, 2),
        }
        expected = [
            ("train", name, 4, *counts, sum(counts) / 4)
            for name, counts in fill_counts.items()
        ]
        expected += [("test", name, 0, 0, 0, None) for name in valid_row]
        assert_rows_equal(preparation.default_fill_report(spark, data_dir), expected)

    def test_baseline_bins_keep_ties_together(self, spark, folder_of):
        ages = [float(age) for age in range(1, 9)] + [None] * 10 + [70.0, 80.0]
        baseline_df = drift.baseline_statistics(
            spark, folder_of(passengers_train=[{"age": age} for age in ages])
        )
        low_age_bins = [
            ("age", n, 2 * n + 1, 2 * n + 2, 2 * n + 1.5, 2, 0.1) for n in range(4)
        ]
        other_bins = [
            ("age", 4, 28, 28, 28, 10, 0.5),
            ("age", 5, 70, 80, 75, 2, 0.1),
            ("pclass", 0, 3, 3, 3, 20, 1),
        ]
        assert_rows_equal(
            baseline_df.filter("feature IN ('age', 'pclass')"),
            low_age_bins + other_bins,
        )

    def test_evaluates_saved_models_on_validation_split(self, spark, folder_of):
        validation_id = (
            spark.range(50).filter(assign_split_by_key("id") == VALID).first().id
        )
        passengers = [
            ("male", 1),
            ("male", 1),
            ("male", 0),
            ("female", 0),
            ("female", None),
        ]
        # Each tree splits on sex. The second cancels out the first, and the third contributes zero.
        leaf_values = [(-0.5, 0.5), (0.5, -0.5), (0.0, 0.0)]
        nodes = [
            {
                "model_dir": "boosted_a",
                "tree_no": tree_no,
                "node_no": node_no,
                "tree_weight": 1.0,
                "leaf_value": value,
            }
            | {
                "feature_no": -1 if node_no else 1,
                "split_at": 0.0,
                "left_no": 1,
                "right_no": 2,
            }
            for tree_no, leaves in enumerate(leaf_values)
            for node_no, value in enumerate([0.0, *leaves])
        ]
        data_dir = folder_of(
            passengers_train=[
                {"passenger_id": validation_id, "sex": sex, "survived": label}
                for sex, label in passengers
            ],
            saved_models=[
                make_sex_based_model("men", 1),
                make_sex_based_model("women", 0),
                make_sex_based_model("boosted_a", 1) | {"algorithm": "GBT"},
            ],
            tree_nodes=nodes,
            model_versions=[version(1, 1, "Production", "r")],
            training_runs=[run("r", model_dir="boosted_a")],
        )
        first_round_loss = -(3 * math.log(HIGH) + math.log(LOW)) / 4
        expected_rounds = [
            (1, first_round_loss, 0.8, True),
            (2, math.log(2), 0.0, False),
            (3, math.log(2), 0.0, False),
        ]
        assert_rows_equal(
            scoring.boosting_round_metrics(spark, data_dir), expected_rounds
        )
        assert_rows_equal(
            scoring.rescore_saved_models(spark, data_dir),
            [
                ("men", "LogReg", 4, 0.75, 0.8, False, True),
                ("women", "LogReg", 4, 0.25, 0.0, False, False),
                ("boosted_a", "GBT", 4, 0.5, 0.0, True, False),
            ],
        )


class TestOutcomes:
    """Requests 1 and 2 arrive on Sunday and are predicted positive. Request 3 arrives on Monday and is predicted negative."""

    @pytest.fixture
    def folder(self, folder_of):
        outcomes = [
            *[(1, 0, utc(2025, 3, 16))] * 2,
            (1, 1, utc(2025, 3, 9)),
            (1, None, utc(2025, 3, 20)),
            *((2, label, utc(2025, 3, 10)) for label in (1, 0, 2)),
            (3, 1, utc(2025, 3, 17) + timedelta(microseconds=1)),
            (3, 0, utc(2025, 3, 9)),
            *((unscored_id, 1, utc(2025, 3, 11)) for unscored_id in (4, 5)),
        ]
        return folder_of(
            score_requests=[
                *(make_request(n, 9, Sex=1) for n in (1, 1, 2)),
                make_request(3, 10, Sex=0),
                make_request(4, 10, Sex="?"),
            ],
            request_outcomes=[
                dict(zip(("request_id", "survived", "reported_at"), outcome))
                for outcome in outcomes
            ],
            saved_models=[make_sex_based_model("logreg_b", 1)],
        )

    def test_weekly_backtest(self, spark, folder):
        expected = [
            ("logreg_b", date(2025, 3, 3), 2, 1, 0.5, 2 / 3),
            ("logreg_b", date(2025, 3, 10), 1, 1, None, 0.0),
        ]
        assert_rows_equal(scoring.backtest_saved_models(spark, folder), expected)

    def test_live_f1(self, spark, folder):
        expected = [
            (date(2025, 3, 9), 2, 1, 1, 0, 2 / 3),
            (date(2025, 3, 10), 1, 0, 0, 1, 0.0),
        ]
        assert_rows_equal(streams.stream_live_f1(spark, folder), expected)

    def test_joins_outcomes_within_seven_days(self, spark, folder):
        joined_df = streams.stream_outcome_join(spark, folder).selectExpr(
            "request_id", "day(reported_at)", "correct"
        )
        assert_rows_equal(
            joined_df, [(1, 16, False), (1, 9, True), (2, 10, True), (2, 10, False)]
        )


class TestRequestStreams:
    """Request 1 appears in every batch, 3 and 6 are rejected, and 4 and 5 arrive over a week late."""

    JUST_BEFORE = streams.ROLLOUT_AT - timedelta(microseconds=1)

    @pytest.fixture
    def folder(self, folder_of):
        duplicate = make_request(1, 17, 9, Sex=1)
        pre_rollout = make_request(4, 16, Sex=1) | {"received_at": self.JUST_BEFORE}
        return folder_of(
            score_requests=(
                [
                    duplicate,
                    duplicate,
                    make_request(2, 17, Sex=0),
                    make_request(3, 25, Age=None),
                ],
                [duplicate, pre_rollout, make_request(6, 17) | {"body": None}],
                [make_request(5, 17, Sex=1), duplicate],
            ),
            saved_models=[
                make_sex_based_model("logreg_a", 1),
                make_sex_based_model("logreg_b", 1),
                make_sex_based_model("boosted_a", 0),
            ],
            model_versions=[
                version(1, 1, "Production", "logreg_a"),
                version(2, 2, "Staging", "boosted_a"),
            ],
            training_runs=[run("logreg_a"), run("boosted_a")],
            passengers_train=[{"sex": "male"}, {"sex": "male"}, {"sex": None}],
        )

    def test_serving_does_not_deduplicate_requests(self, spark, folder):
        responses_df = streams.serve_stream_job(spark, folder).select(
            "request_id", "accepted", "prediction"
        )
        accepted = [*[(1, True, 1)] * 4, (2, True, 0), (4, True, 1), (5, True, 1)]
        assert_rows_equal(responses_df, [*accepted, (3, False, None), (6, False, None)])

    def test_score_once_deduplicates_across_batches(self, spark, folder):
        survivors = [
            (1, 9, 1, "Survived"),
            (4, None, 1, "Survived"),
            (5, None, 1, "Survived"),
        ]
        responses_df = streams.stream_score_once(spark, folder).drop("received_at")
        assert_rows_equal(responses_df, [*survivors, (2, None, 0, "Did not survive")])

    def test_switches_model_at_exact_rollout_time(self, spark, folder):
        post_rollout = [
            *[(1, True, 0)] * 4,
            (2, True, 1),
            (5, True, 0),
            (3, False, None),
            (6, False, None),
        ]
        expected = [
            (4, "logreg_a", True, 1),
            *((n, "boosted_a", *response) for n, *response in post_rollout),
        ]
        assert_rows_equal(streams.stream_restart_new_model(spark, folder), expected)

    def test_late_requests_are_aggregated_by_event_time(self, spark, folder):
        assert_rows_equal(
            streams.stream_serving_stats(spark, folder),
            [
                (datetime(2025, 3, 16, 23), 1, 0, 1, HIGH),
                (datetime(2025, 3, 17), 4, 1, 2, (2 * HIGH + LOW) / 3),
                (datetime(2025, 3, 25), 1, 1, 0, None),
            ],
        )

    def test_late_request_clears_drift_alert(self, spark, folder):
        assert term(2 / 3, 1 / 2) + term(1 / 3, 1 / 2) > 0.1
        assert_rows_equal(
            streams.stream_drift_daily(spark, folder).filter(
                "feature IN ('sex', 'pclass')"
            ),
            [
                (date(2025, 3, 16), "sex", 1, term(2 / 3, 1) + term(1 / 3, 0), True),
                (date(2025, 3, 17), "sex", 3, 0.0, False),
                (date(2025, 3, 16), "pclass", 1, 2 * term(1, 0), True),
                (date(2025, 3, 17), "pclass", 3, 2 * term(1, 0), True),
            ],
        )


def test_selects_best_run_across_batches(spark, folder_of):
    run_batches = (
        [
            run("nan f1", 1, 0.8, val_f1=math.nan),
            run("failed", 1, 0.9, run_status="FAILED"),
            run("nan", 1, math.nan),
        ],
        [
            run("a later job", 3, 0.8, val_f1=0.1),
            run("b", 2, 0.8, val_f1=0.1),
            run("c", 2, 0.8, val_f1=0.1),
        ],
        [
            run("a later candidate", 2, 0.8, val_f1=0.1, candidate_no=2),
            run("lower auc", 1, 0.7, val_f1=0.9),
            run("only", 1, 0.5, val_f1=math.nan, model_name="other"),
            run("no auc", model_name="unmeasured"),
        ],
    )
    best_runs_df = streams.stream_best_run(spark, folder_of(training_runs=run_batches))
    assert_rows_equal(
        best_runs_df,
        [(MODEL_NAME, 6, "b", None, 0.8, 0.1), ("other", 1, "only", None, 0.5, None)],
    )


class TestDeliveryStreams:
    """Files 1 and 2 share a timestamp. File 3 is older but arrives in the last batch, and file 4 is labeled."""

    @pytest.fixture
    def folder(self, folder_of):
        def make_delivery(
            file_id: int,
            day: int,
            *passengers: tuple,
            header: str = HEADER.replace("Survived", "Other"),
        ) -> dict:
            lines = [
                header,
                *(f"{key},1,3,,{sex},,1,0,,8,,C" for key, sex in passengers),
            ]
            return {
                "file_id": file_id,
                "delivered_at": utc(2025, 1, day),
                "csv_text": "\n".join(lines),
            }

        return folder_of(
            manifest_files=(
                [make_delivery(2, 5, (1, "female"), (1, "male"), ("", "male"))],
                [make_delivery(1, 5, (1, "female"), (3, "male"), ("x", "male"))],
                [
                    make_delivery(3, 4, (3, "female")),
                    make_delivery(4, 9, (2, "male"), header=HEADER),
                ],
            ),
            passengers_test=[{"passenger_id": key} for key in (1, 1, 2, 2, None)],
            passengers_train=[{"sex": "male"}] * 3 + [{}] * 2,
            saved_models=[make_sex_based_model("logreg_b", 1)],
        )

    def test_upsert_keeps_latest_unlabeled_row_regardless_of_arrival_order(
        self, spark, folder
    ):
        unchanged_rows = [(key, LOW, 0, None) for key in (2, 2, None)]
        assert_rows_equal(
            streams.stream_prediction_upsert(spark, folder),
            [(1, HIGH, 1, 2), (3, HIGH, 1, 1), *unchanged_rows],
        )

    def test_emits_one_feature_row_per_valid_line(self, spark, folder):
        features_df = streams.stream_preprocess_deliveries(spark, folder)
        passengers = [
            (2, 1, 0),
            (2, 1, 1),
            (2, None, 1),
            (1, 1, 0),
            (1, 3, 1),
            (3, 3, 0),
            (4, 2, 1),
        ]
        result_df = features_df.select(
            "file_id", "passenger_id", "sex", "age", "embarked", "family_size"
        )
        assert_rows_equal(
            result_df, [(*passenger, 28.0, 1, 2) for passenger in passengers]
        )

    def test_drift_from_stored_statistics_is_computed_per_day(self, spark, folder):
        assert_rows_equal(
            drift.drift_from_stored_statistics(spark, folder)
            .filter("feature = 'sex'")
            .drop("feature"),
            [
                (date(2025, 1, 4), 5, 1, term(0.6, 0) + term(0.4, 1), True),
                (date(2025, 1, 5), 5, 5, 0.0, False),
                (date(2025, 1, 9), 5, 1, term(0.6, 1) + term(0.4, 0), True),
            ],
        )


def test_drift_by_event_type_with_missing_values_and_empty_periods(spark, tmp_path):
    cutoff = utc(2024, 1, 16)
    samples_by_type = {
        "tied": ([1.0, 1.0, 1.0, 2.0], [1.0, 1.5, 2.0, 3.0]),
        "missing": ([5.0, None], [math.nan, None]),
        "gone": ([1.0], []),
        None: ([1.0, math.nan], [1.0, None]),
    }
    rows = [
        (event_type, timestamp, value)
        for event_type, samples in samples_by_type.items()
        for timestamp, values in zip(
            (cutoff - timedelta(microseconds=1), cutoff), samples
        )
        for value in values
    ]
    events_df = table(
        spark,
        "event_type STRING, ts TIMESTAMP, value DOUBLE",
        [*rows, ("undated", None, 1.0)],
    )
    events_df.write.parquet(table_path(str(tmp_path), "events"))
    assert_rows_equal(
        drift.drift_by_event_type(spark, str(tmp_path)),
        [
            (
                "tied",
                4,
                4,
                term(0.75, 0.25) + term(0.25, 0.5) + term(0, 0.25),
                0.5,
                True,
            ),
            ("missing", 2, 2, term(0.5, 0) + term(0.5, 1), None, True),
            ("gone", 1, 0, None, None, False),
            (None, 2, 2, 0.0, 0.0, False),
        ],
    )
