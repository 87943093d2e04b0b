"""The three workflow stages, run with file inputs and outputs as they would be under a scheduler."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ballast.operators.split import VALID
from ballast.operators.training import run_concurrently, validate_models
from ballast.passengers import FEATURES, KEY, MODEL_NAME
from ballast.plans.cross_validate import cross_validate
from ballast.plans.evaluate import evaluate, read_predictions, read_runs
from ballast.plans.export import export, stage_export
from ballast.plans.preprocess import preprocess, read_feature_table
from ballast.plans.serve import serve_requests
from ballast.plans.train import train
from ballast.plans.workflow import OutputPaths, run_workflow
from ballast.queries import inputs
from ballast.sources import files
from ballast.sources.csv_folders import write_csv
from ballast.sources.model_store import ModelStore
from ballast.sources.registry import RegistryStore
from ballast.sources.tables import create_local_df, read_spread_table, table_path
from ballast.sources.workspace import materialize, make_unique_path

_EXPERIMENTS = {"labeled_check": "passengers_train", "test_scoring": "passengers_test"}


def preprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess CSV exports of the passenger tables and return the union of both feature tables."""
    outputs = OutputPaths(make_unique_path(spark, "preprocess"))
    raw_paths = {
        dataset: f"{outputs.root}/raw/{dataset}" for dataset in inputs.DATASETS
    }
    for dataset, table in inputs.DATASETS.items():
        write_csv(read_spread_table(spark, data_dir, table), raw_paths[dataset])
    preprocess(
        spark,
        raw_paths["train"],
        raw_paths["test"],
        outputs.train_features,
        outputs.test_features,
    )
    train_df, test_df = (
        read_feature_table(spark, path).select(lit(dataset).alias("dataset"), "*")
        for dataset, path in (
            ("train", outputs.train_features),
            ("test", outputs.test_features),
        )
    )
    return train_df.unionByName(test_df, allowMissingColumns=True)


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train against a copy of the registry and return the three candidates' metrics and the best model's stage."""
    outputs = OutputPaths(make_unique_path(spark, "train"))
    RegistryStore.copy_of(inputs.registry(spark, data_dir), outputs.registry)
    inputs.load_features(spark, data_dir, "passengers_train").write.parquet(
        outputs.train_features
    )
    return train(
        spark,
        outputs.train_features,
        outputs.model,
        outputs.train_metrics,
        MODEL_NAME,
        outputs.registry,
    )


def cross_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return the three candidates' per-fold metrics and which was exported."""
    outputs = OutputPaths(make_unique_path(spark, "cross-validation"))
    inputs.load_features(spark, data_dir, "passengers_train").write.parquet(
        outputs.train_features
    )
    return cross_validate(
        spark, outputs.train_features, outputs.model, outputs.train_metrics
    )


def train_and_serve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, promote it to Production and return its response to every logged request."""
    outputs = OutputPaths(make_unique_path(spark, "train-and-serve"))
    inputs.load_features(spark, data_dir, "passengers_train").write.parquet(
        outputs.train_features
    )
    train(
        spark,
        outputs.train_features,
        outputs.model,
        outputs.train_metrics,
        MODEL_NAME,
        outputs.registry,
    )
    registry = RegistryStore(
        spark, outputs.registry, ModelStore(spark, FEATURES)
    ).read()
    request_log = inputs.load_request_log(spark, data_dir)
    responses = serve_requests(
        request_log,
        registry,
        MODEL_NAME,
        f"{outputs.root}/answers",
        also=[*FEATURES, "probability"],
    )
    metrics = files.read_json(spark, outputs.train_metrics)
    return responses.select(
        *("request_id", "accepted", *FEATURES, "version_no"),
        *(lit(metrics[name]).alias(name) for name in ("best_model", "val_auc")),
        *("probability", "prediction", "prediction_label"),
    )


def export_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state visible to readers after an export, an interrupted overwrite and its rerun.

    Each row contains the stored metrics and the loaded model's metrics on the validation set.
    """
    outputs = OutputPaths(make_unique_path(spark, "export"))
    model_store = inputs.saved_models(spark, data_dir)
    models = {name: model_store.load(name) for name in ("logreg_a", "forest_a")}
    validation_df = materialize(
        inputs.split_passengers(spark, data_dir, spread=True).filter(
            col("side") == VALID
        )
    )
    metrics = {
        row.name: {
            "best_model": models[row.name].algorithm,
            "val_auc": row.val_auc,
            "val_f1": row.val_f1,
        }
        for row in validate_models(validation_df, models, "name").collect()
    }
    # The second job simulates a crash: it stops after staging both writes, without cleaning up.
    phases = {
        "first": ("logreg_a", export),
        "stopped": ("forest_a", stage_export),
        "rerun": ("forest_a", export),
    }
    stored_metrics, loaded_models = [], {}
    for phase, (name, export_fn) in phases.items():
        export_fn(
            spark, models[name], metrics[name], outputs.model, outputs.train_metrics
        )
        stored_metrics.append(
            {"phase": phase, **files.read_json(spark, outputs.train_metrics)}
        )
        loaded_models[phase] = ModelStore(spark).load(outputs.model)
    recomputed_df = validate_models(
        validation_df, loaded_models, "phase"
    ).withColumnsRenamed({"val_auc": "loaded_auc", "val_f1": "loaded_f1"})
    stored_df = create_local_df(
        spark,
        stored_metrics,
        "phase STRING, best_model STRING, val_auc DOUBLE, val_f1 DOUBLE",
    )
    return stored_df.join(recomputed_df, "phase")


def evaluation_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model on the labeled and test datasets and return the logged runs."""
    output_dir = make_unique_path(spark, "evaluations")
    model_store = inputs.saved_models(spark, data_dir)
    model_dirs = list(model_store.published())

    def run_experiment(experiment: str) -> None:
        features_path = f"{output_dir}/{experiment}/features"
        inputs.load_features(
            spark, data_dir, _EXPERIMENTS[experiment], spread=True
        ).write.parquet(features_path)
        for index, model_dir in enumerate(model_dirs):
            outputs = OutputPaths(f"{output_dir}/{experiment}/{index}")
            paths = (
                features_path,
                model_dir,
                outputs.test_metrics,
                outputs.predictions,
            )
            evaluate(
                spark,
                *paths,
                models=model_store,
                experiment=experiment,
                runs_dir=f"{output_dir}/runs",
            )

    run_concurrently(spark, run_experiment, _EXPERIMENTS)
    return read_runs(spark, f"{output_dir}/runs").drop(
        "finished_at", "input", "n_rows", "n_labeled"
    )


def evaluate_job_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's exported test set predictions and the reported prediction count."""
    outputs, _ = _evaluate(spark, data_dir, "passengers_test", "forest_a")
    n_predictions = files.read_json(spark, outputs.test_metrics)["n_predictions"]
    predictions = read_predictions(spark, outputs.predictions)
    return predictions.withColumn("n_predictions", lit(n_predictions).cast("long"))


def evaluate_job_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the gradient-boosted model on the labeled dataset and return the recorded AUC and F1."""
    _, run = _evaluate(spark, data_dir, "passengers_train", "boosted_a")
    schema = "n_predictions BIGINT, n_labeled BIGINT, test_auc DOUBLE, test_f1 DOUBLE"
    return create_local_df(spark, [run | {"n_predictions": run["n_rows"]}], schema)


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages against an empty registry and return the test set features and predictions."""
    outputs = OutputPaths(make_unique_path(spark, "workflow"))
    raw_train_path, raw_test_path = (
        table_path(data_dir, table) for table in inputs.DATASETS.values()
    )
    run_workflow(
        spark, raw_train_path, raw_test_path, outputs.root, also_export=FEATURES
    )
    metrics = files.read_json(spark, outputs.train_metrics)
    return read_predictions(spark, outputs.predictions).select(
        KEY,
        *FEATURES,
        *(lit(metrics[name]).alias(name) for name in ("best_model", "val_auc")),
        "probability",
        col("prediction").cast("int").alias("prediction"),
    )


def _evaluate(
    spark: SparkSession, data_dir: str, table: str, model_dir: str
) -> tuple[OutputPaths, dict]:
    outputs = OutputPaths(make_unique_path(spark, "evaluate"))
    inputs.load_features(spark, data_dir, table, spread=True).write.parquet(
        outputs.test_features
    )
    model_store = inputs.saved_models(spark, data_dir)
    return outputs, evaluate(
        spark,
        outputs.test_features,
        model_dir,
        outputs.test_metrics,
        outputs.predictions,
        models=model_store,
    )
