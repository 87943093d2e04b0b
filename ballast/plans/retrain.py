"""Retrain models on served requests with known outcomes."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, struct, when

from ballast import passengers
from ballast.functions.periods import utc_day
from ballast.operators import drift
from ballast.operators.columns import LABEL, rename_label_column
from ballast.operators.features import featurize
from ballast.operators.models import Model, score_with_named
from ballast.operators.promotion import PRODUCTION
from ballast.operators.requests import get_accepted_requests, join_outcomes
from ballast.operators.split import TRAIN, VALID, assign_split_by_key, split_examples
from ballast.operators.training import (
    Candidate,
    TrainValidSplit,
    LogisticLearner,
    validate_models,
)
from ballast.plans.drift import write_baseline_profile
from ballast.plans.export import export
from ballast.sources.registry import RegistryStore, Release
from ballast.sources.tables import create_local_df, store
from ballast.sources.workspace import materialize

CHALLENGER, INCUMBENT = "challenger", "incumbent"

_COMPARISON_SCHEMA = "role STRING, n_train BIGINT, n_valid BIGINT, val_auc DOUBLE, val_f1 DOUBLE, is_winner BOOLEAN"
_ATTEMPT_SCHEMA = (
    "request_day DATE, n_train BIGINT, n_valid BIGINT, champion_auc DOUBLE, "
    "challenger_auc DOUBLE, new_version_no BIGINT, new_stage STRING"
)


@dataclass(frozen=True)
class RetrainingPolicy:
    """Settings for when drift triggers retraining and which candidate is fitted.

    Small samples can exceed the threshold by chance, so the alarm uses the daily PSI minus its
    expected noise, and retraining requires ``drifted_days`` consecutive alarm days. ``pause_days`` is
    both the validation window and the cooldown between attempts, so the champion is never evaluated
    on requests it was trained on. With ``skip_contradictory``, requests with inconsistent features
    are still scored, but are excluded from drift detection and training.
    """

    threshold: float = drift.DRIFT_THRESHOLD
    skip_contradictory: bool = False
    drifted_days: int = 3
    pause_days: int = 7
    candidate: Candidate = LogisticLearner()

    def retraining_days(self, alarm_days: Collection[date]) -> list[date]:
        """Return the days that trigger an end-of-day retraining."""
        trigger_days: list[date] = []
        for day in sorted(alarm_days):
            is_sustained = all(
                day - timedelta(offset) in alarm_days
                for offset in range(self.drifted_days)
            )
            if is_sustained and (
                not trigger_days or day - trigger_days[-1] >= timedelta(self.pause_days)
            ):
                trigger_days.append(day)
        return trigger_days


def retrain(
    train_df: DataFrame,
    labeled_requests: DataFrame,
    validate_from: datetime,
    incumbent: Model,
    model_dir: str,
    metrics_file: str,
    candidate: Candidate = LogisticLearner(),
) -> DataFrame:
    """Fit on the raw training data and the requests before ``validate_from``; validate on later requests.

    Saves the new model and writes its metrics as JSON. Returns one row for the challenger and one
    for the incumbent. The challenger wins only if its AUC is strictly higher.
    """
    spark = train_df.sparkSession
    split = _build_retraining_split(
        train_df, labeled_requests, col("received_at") >= validate_from
    )
    challenger = candidate.fit(split)
    metrics_by_role = _compare_models(split, challenger, incumbent)
    export(
        spark,
        challenger,
        {"model_dir": model_dir, **metrics_by_role[CHALLENGER]},
        model_dir,
        metrics_file,
    )

    new_auc, old_auc = (
        metrics_by_role[role]["val_auc"] for role in (CHALLENGER, INCUMBENT)
    )
    challenger_wins = new_auc is not None and old_auc is not None and new_auc > old_auc
    winner = CHALLENGER if challenger_wins else INCUMBENT
    report = [
        row | {"is_winner": role == winner} for role, row in metrics_by_role.items()
    ]
    return create_local_df(spark, report, _COMPARISON_SCHEMA)


def retrain_on_drift(
    train_df: DataFrame,
    requests: DataFrame,
    outcomes: DataFrame,
    registry: RegistryStore,
    model_name: str,
    output_dir: str,
    policy: RetrainingPolicy = RetrainingPolicy(),
) -> DataFrame:
    """Replay a request log day by day, and retrain the served model when the traffic drifts.

    After the policy's number of consecutive alarm days, a challenger is fitted on the training
    data and the outcomes reported so far. The challenger and the champion are evaluated on a
    holdout of recent requests, and the result goes to the promotion gate. A promoted challenger
    serves subsequent requests; otherwise it stays in Staging.

    The baseline, daily drift and responses are written under ``output_dir``. Returns one row per
    day with the serving version, the ``n_skipped`` request count, the ``feature`` with the highest
    ``psi`` and its ``drifted`` flag, the highest noise-adjusted PSI (``excess_psi``) and its
    ``alarm`` flag, and the end-of-day retraining attempt, if any.
    """
    releases_by_day = {date.min: registry.read().production(model_name)}
    is_contradictory = greatest(
        *map(passengers.FEATURE_SPEC.contradicted_by, passengers.FEATURES)
    )
    traffic = materialize(
        get_accepted_requests(requests, passengers.REQUEST_FIELDS).withColumns(
            {
                "request_day": utc_day("received_at"),
                "skipped": is_contradictory & lit(policy.skip_contradictory),
            }
        )
    )
    monitored_df = traffic.filter(~col("skipped"))
    profile = write_baseline_profile(train_df, f"{output_dir}/baseline")
    drift_df = store(_daily_drift(monitored_df, profile, policy), f"{output_dir}/drift")

    job = _RetrainingJob(train_df, monitored_df, outcomes, registry, model_name, policy)
    attempts = []
    for day in policy.retraining_days(
        {row.request_day for row in drift_df.filter("alarm").collect()}
    ):
        attempt, promoted_release = job.after(
            day, champion=releases_by_day[max(releases_by_day)].model
        )
        attempts.append(attempt)
        if promoted_release:
            releases_by_day[day + timedelta(1)] = promoted_release

    responses = store(
        _score_with_served_releases(traffic, releases_by_day), f"{output_dir}/answers"
    )
    daily_counts = responses.groupBy("request_day", "version_no").agg(
        count("*").alias("n_requests"),
        count_if(col("prediction") == 1).alias("n_survived"),
        count_if("skipped").alias("n_skipped"),
    )
    attempts_df = create_local_df(train_df.sparkSession, attempts, _ATTEMPT_SCHEMA)
    return daily_counts.join(drift_df, "request_day", "left").join(
        attempts_df, "request_day", "left"
    )


@dataclass(frozen=True)
class _RetrainingJob:
    training: DataFrame
    traffic: DataFrame
    outcomes: DataFrame
    registry: RegistryStore
    model_name: str
    policy: RetrainingPolicy

    def after(self, day: date, champion: Model) -> tuple[dict, Release | None]:
        """Retrain on data as of the end of ``day``; return the attempt record and the promoted release, if any."""
        started_at = datetime.now(timezone.utc)
        split = self._known_at(
            datetime.combine(day + timedelta(1), time(), timezone.utc)
        )
        attempt = {
            "request_day": day,
            "n_train": split.train.n_rows,
            "n_valid": split.valid.n_rows,
        }
        if not split.valid.has_both_classes:
            return attempt, None

        run = self.registry.save_model(self.policy.candidate.fit(split), started_at)
        metrics_by_role = _compare_models(split, run.model, champion)
        runs_df = self.registry.record_job(
            self.model_name, [run], [metrics_by_role[CHALLENGER]]
        )
        champion_auc = (
            lit(metrics_by_role[INCUMBENT]["val_auc"])
            .cast("double")
            .alias("champion_auc")
        )
        challenger_df = runs_df.select("model_name", "run_id", "val_auc", champion_auc)
        decision = self.registry.register(challenger_df).decisions.first()
        attempt |= {
            "champion_auc": decision.champion_auc,
            "challenger_auc": decision.val_auc,
            "new_version_no": decision.version_no,
            "new_stage": decision.stage,
        }
        release = Release(decision.version_no, run.model_dir, run.model)
        return attempt, release if decision.stage == PRODUCTION else None

    def _known_at(self, cutoff: datetime) -> TrainValidSplit:
        labeled_df = join_outcomes(
            self.traffic.filter(col("received_at") < cutoff),
            self.outcomes.filter(col("reported_at") < cutoff),
            passengers.LABEL,
        )
        is_recent = col("received_at") >= cutoff - timedelta(self.policy.pause_days)
        return _build_retraining_split(
            self.training,
            labeled_df,
            is_recent & (assign_split_by_key("request_id") == VALID),
        )


def _build_retraining_split(
    train_df: DataFrame, labeled_requests: DataFrame, is_holdout: Column
) -> TrainValidSplit:
    """Union the passengers' training split with the requests, holding out those matching ``is_holdout``."""
    features = passengers.FEATURES
    label = passengers.LABEL
    features_df = rename_label_column(
        featurize(train_df, passengers.FEATURE_SPEC, keep=[label]), label
    )
    historical_df = split_examples(features_df, features, passengers.KEY).filter(
        col("side") == TRAIN
    )
    requests_df = rename_label_column(labeled_requests, label).withColumn(
        "side", when(is_holdout, VALID).otherwise(TRAIN)
    )
    columns = [*features, LABEL, "side"]
    return TrainValidSplit(
        historical_df.select(columns).unionByName(requests_df.select(columns)), features
    )


def _compare_models(
    split: TrainValidSplit, challenger: Model, incumbent: Model
) -> dict[str, dict]:
    metrics_df = validate_models(
        split.valid.rows, {CHALLENGER: challenger, INCUMBENT: incumbent}, "role"
    )
    rows = metrics_df.collect()
    return {row.role: row.asDict() | {"n_train": split.train.n_rows} for row in rows}


def _daily_drift(
    traffic: DataFrame, profile: DataFrame, policy: RetrainingPolicy
) -> DataFrame:
    """Return each day's highest-PSI feature, and whether any noise-adjusted PSI exceeds the threshold."""
    edges = drift.get_profile_bin_edges(profile, passengers.CONTINUOUS_FEATURES)
    counts = materialize(
        drift.bin_counts(traffic, passengers.FEATURES, edges, ["request_day"])
    )
    psi_df = drift.psi_against_profile(
        counts, profile, ["request_day"], policy.threshold
    )
    noise_df = drift.expected_psi_noise(psi_df, profile, ["request_day"])
    grouped_by_day = psi_df.join(noise_df, ["request_day", "feature"], "left").groupBy(
        "request_day"
    )
    max_psi_feature = F.max(struct("psi", "feature", "drifted")).alias("worst")
    return grouped_by_day.agg(
        max_psi_feature, F.max(col("psi") - col("noise")).alias("excess_psi")
    ).select(
        *("request_day", "worst.feature", "worst.psi", "worst.drifted", "excess_psi"),
        (col("excess_psi") > policy.threshold).alias("alarm"),
    )


def _score_with_served_releases(
    traffic: DataFrame, releases_by_day: dict[date, Release]
) -> DataFrame:
    """Score each request with the latest release that was live on its request day."""
    version_no = model_dir = lit(None)
    for day, release in sorted(releases_by_day.items()):
        is_live = col("request_day") >= day if day > date.min else lit(True)
        version_no = when(is_live, release.version_no).otherwise(version_no)
        model_dir = when(is_live, release.model_dir).otherwise(model_dir)
    assigned_df = traffic.withColumns(
        {"version_no": version_no.cast("long"), "model_dir": model_dir}
    )
    models = {release.model_dir: release.model for release in releases_by_day.values()}
    scored_df = score_with_named(assigned_df, models, "model_dir")
    return scored_df.select(
        "request_id",
        "request_day",
        "version_no",
        "skipped",
        "probability",
        "prediction",
    )
