"""Model registry promotion rules, implemented as queries over model versions and training runs.

A model's champion is its latest Production version. A challenger replaces it only if its AUC is
strictly higher or the champion has no AUC; the model's existing Production versions are then
archived. Every function processes all model names at once, using per-model aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    expr,
    greatest,
    hypot,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from ballast.functions.numeric import nan_to_null
from ballast.operators.latest import get_latest_per_key
from ballast.operators.running import running_aggregates
from ballast.operators.selection import JOB_KEY, get_job_winners

PRODUCTION = "Production"
STAGING = "Staging"
ARCHIVED = "Archived"

# Two-sided critical value of the standard normal distribution at 95% confidence.
_Z_CRITICAL_VALUE = 1.96


def get_latest_in_stage(versions: DataFrame, runs: DataFrame, stage: str) -> DataFrame:
    """Return each model's latest version in ``stage``, with its run's ``val_auc`` and ``model_dir``.

    These are null for a model with no version in that stage. ``n_in_stage``, ``last_version_no`` and
    ``last_created_at`` are aggregated over all of the model's versions.
    """
    in_stage = col("stage") == stage
    summary_df = versions.groupBy("model_name").agg(
        F.max(when(in_stage, struct("created_at", "version_no", "run_id"))).alias(
            "newest"
        ),
        count_if(in_stage).alias("n_in_stage"),
        F.max("version_no").alias("last_version_no"),
        F.max("created_at").alias("last_created_at"),
    )
    latest_df = summary_df.select("*", "newest.version_no", "newest.run_id").drop(
        "newest"
    )
    return join_run_details(latest_df, runs)


def join_run_details(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the ``val_auc`` (null if NaN) and ``model_dir`` of each version's run, if it exists."""
    run_details = runs.select(
        "run_id", nan_to_null("val_auc").alias("val_auc"), "model_dir"
    )
    return versions.join(run_details, "run_id", "left")


def get_champions(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each model's champion version, run, stored AUC and directory, or nulls if it has no champion."""
    return get_latest_in_stage(versions, runs, PRODUCTION).select(
        "model_name",
        "version_no",
        "run_id",
        col("val_auc").alias("champion_auc"),
        "model_dir",
    )


def beats_champion(challenger_auc: Column, champion_auc: Column) -> Column:
    """Return whether the challenger has an AUC and the champion's AUC is null or strictly lower."""
    return challenger_auc.isNotNull() & (
        champion_auc.isNull() | (challenger_auc > champion_auc)
    )


def gate(challengers: DataFrame, versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Assign a ``stage`` to one challenger per ``model_name`` based on its ``val_auc``.

    Adds ``champion_version``, ``champion_auc``, ``n_to_archive``, and the ``version_no`` and
    ``created_at`` that make the challenger the model's latest version. If ``challengers`` already
    has a ``champion_auc`` column, measured on the same rows, it overrides the stored AUC.
    """
    champions = get_latest_in_stage(versions, runs, PRODUCTION).withColumnsRenamed(
        {"version_no": "champion_version", "val_auc": "stored_auc"}
    )
    joined_df = challengers.join(
        champions.drop("run_id", "model_dir"), "model_name", "left"
    )
    if "champion_auc" not in challengers.columns:
        joined_df = joined_df.withColumn("champion_auc", col("stored_auc"))
    is_promoted = beats_champion(col("val_auc"), col("champion_auc"))
    return joined_df.withColumns(
        {
            "stage": when(is_promoted, PRODUCTION).otherwise(STAGING),
            "n_to_archive": coalesce(when(is_promoted, col("n_in_stage")), lit(0)),
            "version_no": coalesce("last_version_no", lit(0)) + 1,
            "created_at": greatest("last_created_at", current_timestamp()),
        }
    ).drop("stored_auc", "n_in_stage", "last_version_no", "last_created_at")


def gate_sequentially(
    challengers: DataFrame, versions: DataFrame, runs: DataFrame, order_by: str
) -> DataFrame:
    """Evaluate several challengers per model, as if :func:`gate` were applied to each in order.

    ``order_by`` names a numeric column that is unique within a model. Adds the ``champion_auc`` each
    challenger is compared with, its ``version_no`` and ``created_at``, and its final ``stage`` after
    all challengers have been evaluated.
    """
    gated_df = gate(_add_running_best_auc(challengers, order_by), versions, runs)
    champion_auc = greatest("champion_auc", "val_auc_before")
    return gated_df.select(
        *challengers.drop("champion_auc").columns,
        champion_auc.alias("champion_auc"),
        (col("version_no") + col("n_versions_before")).alias("version_no"),
        "created_at",
        _final_stage(beats_champion(col("val_auc"), champion_auc)).alias("stage"),
    )


def compare_with_champions(
    candidates: DataFrame,
    versions: DataFrame,
    runs: DataFrame,
    splits: DataFrame | None = None,
) -> DataFrame:
    """Add ``champion_auc``, ``champion_error``, ``noise`` and ``verdict`` to :func:`auc_with_std_error` output.

    Unlike :func:`gate`, which promotes on any improvement, this tests for significance. A candidate
    is ``better`` or ``worse`` only if the AUC difference exceeds ``noise``, the 95% margin of error
    of the two samples, and ``unclear`` otherwise. The verdict is null if either AUC or the
    candidate's standard error is missing. The champion's standard error is derived from the
    validation row counts in ``splits`` for its job. Without valid counts it is null, and the
    champion's AUC is treated as exact.

    A perfectly separated or constant sample has zero estimated error regardless of its size, so the
    candidate's error is floored at that of a model with the champion's AUC on the same class counts.
    """
    champions = get_champions(versions, runs)
    champion_error = lit(None).cast("double")
    auc = col("champion_auc")
    n_positive = col("n_valid_positive")
    if splits is not None:
        champions = champions.join(
            runs.select("run_id", "job_id").join(splits, "job_id"), "run_id", "left"
        )
        champion_error = _auc_std_error(
            auc, n_positive, col("n_valid").cast("double") - n_positive
        )
    candidate_error = greatest(
        "std_error", _auc_std_error(auc, col("n_positive"), col("n_negative"))
    )
    diff_error = hypot(candidate_error, coalesce("champion_error", lit(0.0)))
    diff, noise = col("auc") - auc, col("noise")
    verdict = (
        when(diff > noise, "better")
        .when(diff < -noise, "worse")
        .when(diff <= noise, "unclear")
    )
    return (
        candidates.join(
            champions.select("model_name", auc, champion_error.alias("champion_error")),
            "model_name",
            "left",
        )
        .withColumn(
            "noise",
            when(
                col("std_error").isNotNull() & auc.isNotNull(),
                _Z_CRITICAL_VALUE * diff_error,
            ),
        )
        .withColumn("verdict", verdict)
    )


def build_registry_changes(decisions: DataFrame, versions: DataFrame) -> DataFrame:
    """Build the version rows that apply the :func:`gate` decisions, each tagged with its ``change`` type."""
    added_df = decisions.select(*versions.columns, lit("added").alias("change"))
    in_production = col("stage") == PRODUCTION
    archived_df = (
        versions.filter(in_production)
        .join(decisions.filter(in_production), "model_name", "left_semi")
        .withColumns({"stage": lit(ARCHIVED), "change": lit("archived")})
    )
    return added_df.unionByName(archived_df)


def find_unregistered_winners(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each model's most recent job winner, unless a run from that job is already registered."""
    latest_winners = get_latest_per_key(
        get_job_winners(runs), ["model_name"], ["job_id"]
    )
    registered_runs = runs.join(versions, ["model_name", "run_id"], "left_semi")
    return latest_winners.join(
        registered_runs.select(*JOB_KEY).distinct(), list(JOB_KEY), "left_anti"
    )


def replay_promotions(runs: DataFrame) -> DataFrame:
    """Rebuild the registry by applying the promotion rule to the run history alone.

    A job winner is promoted if and only if it beats all earlier winners for its model, so the
    champion's AUC is a running maximum and there is no need to iterate over jobs.
    """
    history = _add_running_best_auc(
        get_job_winners(runs).select(*JOB_KEY, "run_id", "val_auc"), "job_id"
    )
    is_promoted = beats_champion(col("val_auc"), col("val_auc_before"))
    return history.select(
        *JOB_KEY,
        "run_id",
        (col("n_versions_before") + 1).alias("version_no"),
        "val_auc",
        col("val_auc_before").alias("champion_auc"),
        is_promoted.alias("promoted"),
        _final_stage(is_promoted).alias("final_stage"),
    )


def audit_registry(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Report inconsistencies that could affect serving or promotion, one row per version and ``finding``."""
    champions = get_latest_in_stage(versions, runs, PRODUCTION).select(
        "model_name",
        "last_version_no",
        col("version_no").alias("champion_version"),
        col("val_auc").alias("champion_auc"),
    )
    checks = {
        "extra_production": f"stage = '{PRODUCTION}' AND version_no != champion_version",
        "missing_run": "model_dir IS NULL",
        "missing_auc": "model_dir IS NOT NULL AND val_auc IS NULL",
        "staged_above_champion": f"stage = '{STAGING}' AND val_auc > champion_auc",
        "no_champion": "champion_version IS NULL AND version_no = last_version_no",
    }
    findings_sql = ", ".join(
        f"IF({condition}, '{finding}', NULL)" for finding, condition in checks.items()
    )
    return (
        join_run_details(versions, runs)
        .join(champions, "model_name")
        .select(
            "model_name",
            "version_no",
            expr(f"explode(array({findings_sql})) AS finding"),
            "stage",
        )
        .filter(col("finding").isNotNull())
    )


def _auc_std_error(auc: Column, n_positive: Column, n_negative: Column) -> Column:
    """Estimate an AUC's standard error from class counts (Hanley and McNeil 1982, in Newcombe's symmetric form)."""
    n_positive = n_positive.cast("double")
    q_terms = try_divide(1 - auc, 2 - auc) + try_divide(auc, 1 + auc)
    numerator = auc * (1 - auc) * (1 + ((n_positive + n_negative) / 2 - 1) * q_terms)
    return when(
        (n_positive > 0) & (n_negative > 0) & (numerator >= 0),
        sqrt(numerator / (n_positive * n_negative)),
    )


def _add_running_best_auc(challengers: DataFrame, order_by: str) -> DataFrame:
    """Add the count and best AUC of the preceding challengers, and the overall best AUC, per model."""
    counted_df = challengers.withColumn("n_versions", lit(1))
    return running_aggregates(
        counted_df, ["model_name"], order_by, sums=["n_versions"], maxima=["val_auc"]
    )


def _final_stage(is_promoted: Column) -> Column:
    """Return each challenger's final stage. The last one promoted has the best AUC; earlier ones are archived."""
    is_best = col("val_auc") == col("val_auc_overall")
    return when(~is_promoted, STAGING).when(is_best, PRODUCTION).otherwise(ARCHIVED)
