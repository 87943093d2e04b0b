"""Command-line interface. Run jobs with ``python -m ballast <job> ...`` or through spark-submit."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ballast import passengers
from ballast.operators.drift import DRIFT_THRESHOLD
from ballast.operators.training import CANDIDATES, Candidate, RandomForestLearner
from ballast.plans.cross_validate import cross_validate
from ballast.plans.drift import (
    detect_drift,
    detect_drift_in_statistics,
    write_baseline_profile,
    write_feature_statistics,
)
from ballast.plans.evaluate import DEFAULT_EXPERIMENT, evaluate, read_runs
from ballast.plans.history import FeatureHistory
from ballast.plans.preprocess import preprocess, read_feature_table, read_raw
from ballast.plans.promote import register_and_promote, register_jobs
from ballast.plans.serve import serve_requests
from ballast.plans.train import train
from ballast.plans.workflow import run_workflow
from ballast.queries import all_queries
from ballast.session import session_builder
from ballast.sources.delivery_folder import read_deliveries
from ballast.sources.model_store import ModelStore
from ballast.sources.registry import RegistryStore
from ballast.sources.tables import SCHEMAS, store
from ballast.streaming import deliveries, serving
from ballast.streaming.inbox import read_table_stream, read_csv_stream

Arguments = argparse.Namespace

_ALGORITHMS = {candidate.algorithm: candidate for candidate in CANDIDATES}
_OPTIONS = {
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "moment": {
        "type": datetime.fromisoformat,
        "help": "such as 2025-03-17T12:00; UTC unless it names an offset",
    },
    "--label": {"default": passengers.LABEL, "help": "the label column"},
    "--model-name": {
        "default": passengers.MODEL_NAME,
        "help": "the name in the registry",
    },
    "--algorithms": {
        "nargs": "+",
        "choices": list(_ALGORITHMS),
        "default": list(_ALGORITHMS),
    },
    "--files": {
        "type": int,
        "help": "how many CSV files to write; by default one per task",
    },
    "--bootstrap-units": {
        "type": int,
        "default": RandomForestLearner.bootstrap_units,
        "help": "with more training rows than this, the forest resamples equal rows in blocks",
    },
    "--folds": {"type": int, "default": 5},
    "--no-line-breaks": {
        "action": "store_const",
        "const": False,
        "dest": "multiline",
        "help": "no CSV value spans lines; saves the scan that would find that out",
    },
    "--by": {
        "nargs": "+",
        "default": [],
        "help": "columns whose groups are counted apart",
    },
    "--experiment": {
        "help": f"the name that groups runs; a new run's is {DEFAULT_EXPERIMENT!r} by default"
    },
    "--runs": {"help": "where to record the run; by default beside the metrics file"},
    "--published": {"help": "a folder with the saved_models and tree_nodes tables"},
    "--format": {
        "choices": ["parquet", "json"],
        "default": "parquet",
        "help": "of the requests",
    },
    "--every": {
        "help": "keep running, with a batch at an interval such as '30 seconds'"
    },
    "--threshold": {"type": float, "default": DRIFT_THRESHOLD},
    "--output": {
        "help": "write the result here as Parquet instead of showing its first rows"
    },
}


def _run_preprocess(spark: SparkSession, args: Arguments) -> None:
    """Transform raw passenger data into feature tables."""
    paths = (args.train_in, args.test_in, args.train_out, args.test_out)
    preprocess(spark, *paths, args.label, multiline=args.multiline, n_files=args.files)


def _run_train(spark: SparkSession, args: Arguments) -> None:
    """Train the candidate models, export the best one and evaluate it for promotion."""
    paths = (args.features, args.export, args.metrics, args.model_name, args.registry)
    train(spark, *paths, args.label, candidates=_build_candidates(args)).show(
        truncate=False
    )


def _run_evaluate(spark: SparkSession, args: Arguments) -> None:
    """Export a saved model's predictions and report its metrics."""
    paths = (args.features, args.model, args.metrics, args.predictions)
    options = {
        "models": _create_model_store(spark, args),
        "runs_dir": args.runs,
        "n_files": args.files,
    }
    experiment = args.experiment or DEFAULT_EXPERIMENT
    print(
        json.dumps(
            evaluate(spark, *paths, args.label, experiment=experiment, **options),
            indent=2,
        )
    )


def _list_runs(spark: SparkSession, args: Arguments) -> None:
    """List the recorded evaluation runs."""
    _deliver(
        read_runs(spark, args.runs_dir, args.experiment).orderBy("finished_at"), args
    )


def _run_cross_validate(spark: SparkSession, args: Arguments) -> None:
    """Select the best candidate by cross-validation, refit it on all rows and export it."""
    paths = (args.features, args.export, args.metrics)
    cross_validate(
        spark,
        *paths,
        args.label,
        n_folds=args.folds,
        candidates=_build_candidates(args),
    ).show(truncate=False)


def _run_workflow(spark: SparkSession, args: Arguments) -> None:
    """Preprocess, train and evaluate, skipping the stages that are up to date."""
    paths = (args.train_in, args.test_in, args.output_dir)
    options = {"candidates": _build_candidates(args), "multiline": args.multiline}
    executed_stages = run_workflow(
        spark, *paths, args.model_name, args.label, **options
    )
    print("ran:", ", ".join(executed_stages) or "nothing, all stages are up to date")


def _run_promote(spark: SparkSession, args: Arguments) -> None:
    """Register the latest winning run for each model name and promote it if it outperforms the champion."""
    register_and_promote(RegistryStore(spark, args.registry)).groupBy(
        "change"
    ).count().show()


def _run_register(spark: SparkSession, args: Arguments) -> None:
    """Add a Parquet table of training runs to the registry and evaluate each job's best run for promotion."""
    runs = spark.read.schema(SCHEMAS["training_runs"]).parquet(args.training_runs)
    register_jobs(RegistryStore(spark, args.registry), runs).groupBy(
        "stage"
    ).count().show()


def _run_ingest_stream(spark: SparkSession, args: Arguments) -> None:
    """Stream incoming CSV files into feature rows, resuming from the last checkpoint."""
    deliveries.preprocess(
        read_csv_stream(spark, args.inbox), args.output_dir, args.every
    ).awaitTermination()


def _merge_history(spark: SparkSession, args: Arguments) -> None:
    """Merge a directory of delivered CSV files into the history of a training feature table."""
    history = FeatureHistory(spark, args.history)
    history.start_with(read_feature_table(spark, args.features))
    history.merge(read_deliveries(spark, args.inbox))


def _export_snapshot(spark: SparkSession, args: Arguments) -> None:
    """Write a point-in-time snapshot of the training feature table as input for the train job."""
    as_of = args.moment.replace(tzinfo=args.moment.tzinfo or timezone.utc)
    FeatureHistory(spark, args.history).write_as_of(as_of, args.output_dir)


def _run_serve(spark: SparkSession, args: Arguments) -> None:
    """Score a request log with the Production model."""
    requests = spark.read.load(args.requests, args.format, SCHEMAS["score_requests"])
    registry = RegistryStore(
        spark, args.registry, _create_model_store(spark, args)
    ).read()
    serve_requests(requests, registry, args.model_name, args.output_dir)


def _run_serve_stream(spark: SparkSession, args: Arguments) -> None:
    """Score request files as they arrive, resuming from the last checkpoint."""
    requests = read_table_stream(
        spark, args.requests, "score_requests", file_format=args.format
    )
    registry = RegistryStore(
        spark, args.registry, _create_model_store(spark, args)
    ).read()
    serving.serve(
        requests, registry, args.model_name, args.output_dir, args.every
    ).awaitTermination()


def _check_drift(spark: SparkSession, args: Arguments) -> None:
    """Check each feature of new raw passenger data for drift from the baseline."""
    baseline_df, new_df = (
        read_raw(spark, path, multiline=args.multiline)
        for path in (args.baseline, args.new)
    )
    _deliver(detect_drift(baseline_df, new_df, args.threshold), args)


def _save_baseline(spark: SparkSession, args: Arguments) -> None:
    """Store the profile of raw training passengers, for compare-statistics."""
    write_baseline_profile(
        read_raw(spark, args.raw, multiline=args.multiline), args.output_dir
    )


def _save_statistics(spark: SparkSession, args: Arguments) -> None:
    """Store the value counts of new raw passengers, for compare-statistics."""
    write_feature_statistics(
        read_raw(spark, args.raw, multiline=args.multiline), args.output_dir, args.by
    )


def _compare_statistics(spark: SparkSession, args: Arguments) -> None:
    """Check saved statistics for drift from a saved baseline, without reading the raw data."""
    _deliver(
        detect_drift_in_statistics(
            spark, args.baseline, args.statistics, args.threshold
        ),
        args,
    )


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a query from ballast.queries, such as metrics.roc_auc, on a data directory."""
    _deliver(all_queries()[args.name](spark, args.data_dir), args)


# Maps each job name to its handler and its space-separated positional arguments and options.
_JOBS: dict[str, tuple[Callable[[SparkSession, Arguments], None], str]] = {
    "preprocess": (
        _run_preprocess,
        "train_in test_in train_out test_out --label --files --no-line-breaks",
    ),
    "train": (
        _run_train,
        "features export metrics registry --model-name --label --algorithms --bootstrap-units",
    ),
    "cross-validate": (
        _run_cross_validate,
        "features export metrics --label --folds --algorithms --bootstrap-units",
    ),
    "evaluate": (
        _run_evaluate,
        "features model metrics predictions --label --published --experiment --runs --files",
    ),
    "runs": (_list_runs, "runs_dir --experiment --output"),
    "workflow": (
        _run_workflow,
        "train_in test_in output_dir --model-name --label --algorithms --bootstrap-units --no-line-breaks",
    ),
    "promote": (_run_promote, "registry"),
    "register": (_run_register, "training_runs registry"),
    "ingest-stream": (_run_ingest_stream, "inbox output_dir --every"),
    "history": (_merge_history, "features inbox history"),
    "as-of": (_export_snapshot, "history moment output_dir"),
    "serve": (
        _run_serve,
        "requests registry output_dir --model-name --published --format",
    ),
    "serve-stream": (
        _run_serve_stream,
        "requests registry output_dir --model-name --published --format --every",
    ),
    "drift": (_check_drift, "baseline new --threshold --output --no-line-breaks"),
    "baseline": (_save_baseline, "raw output_dir --no-line-breaks"),
    "statistics": (_save_statistics, "raw output_dir --by --no-line-breaks"),
    "compare-statistics": (
        _compare_statistics,
        "baseline statistics --threshold --output",
    ),
    "query": (_run_query, "name data_dir --output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job, reusing the active Spark session if there is one."""
    parser = argparse.ArgumentParser(prog="ballast", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, (handler, arguments) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments.split():
            job_parser.add_argument(argument, **_OPTIONS.get(argument, {}))
    args = parser.parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or session_builder(f"ballast {args.job}").getOrCreate()
    )
    _JOBS[args.job][0](spark, args)


def _build_candidates(args: Arguments) -> list[Candidate]:
    forest = replace(
        _ALGORITHMS[RandomForestLearner.algorithm], bootstrap_units=args.bootstrap_units
    )
    return [
        forest if name == RandomForestLearner.algorithm else _ALGORITHMS[name]
        for name in args.algorithms
    ]


def _create_model_store(spark: SparkSession, args: Arguments) -> ModelStore:
    return ModelStore(spark, passengers.FEATURES, args.published)


def _deliver(result_df: DataFrame, args: Arguments) -> None:
    if args.output:
        store(result_df, args.output)
    else:
        result_df.show(truncate=False)
