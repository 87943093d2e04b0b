"""Model selection: rank candidates and training runs by highest AUC, then highest F1, then earliest.

Metrics are compared without rounding, and a candidate without an AUC is never selected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bool_and,
    col,
    count,
    expr,
    lit,
    min_by,
    nullif,
    row_number,
    struct,
    when,
)

from ballast.functions.numeric import nan_to_null
from ballast.functions.periods import utc_month

FINISHED = "FINISHED"
JOB_KEY = ("model_name", "job_id")


def rank_candidates(
    candidates: DataFrame, algorithms: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``place`` and ``is_best``, given one row per algorithm with ``val_auc`` and ``val_f1``.

    Ties on both metrics are broken by the order of ``algorithms``; unlisted ones sort last, by name.
    """
    algorithm_position = nullif(
        array_position(lit(list(algorithms)), col("algorithm")), lit(0)
    )
    window = Window.partitionBy(*group_by).orderBy(
        nan_to_null("val_auc").desc_nulls_last(),
        nan_to_null("val_f1").desc_nulls_last(),
        algorithm_position.asc_nulls_last(),
        "algorithm",
    )
    ranked_df = candidates.withColumn("place", row_number().over(window))
    return ranked_df.withColumn(
        "is_best", (col("place") == 1) & nan_to_null("val_auc").isNotNull()
    )


def get_job_winners(runs: DataFrame) -> DataFrame:
    """Return the best run of each training job whose runs have all finished."""
    jobs = runs.groupBy(*JOB_KEY).agg(
        _best_run().alias("best"),
        bool_and(col("run_status") == FINISHED).alias("finished"),
        count("*").alias("n_candidates"),
    )
    return jobs.filter(col("finished") & col("best").isNotNull()).select(
        *JOB_KEY,
        "best.run_id",
        col("best.algorithm").alias("best_model"),
        "best.val_auc",
        "best.val_f1",
        "n_candidates",
    )


def best_runs(runs: DataFrame) -> DataFrame:
    """Return the best finished run per model name across all jobs, with the eligible run count as ``n_runs``.

    The aggregation state is one row per model name, so this also supports streaming input.
    """
    eligible_runs = runs.filter(
        (col("run_status") == FINISHED) & nan_to_null("val_auc").isNotNull()
    )
    return (
        eligible_runs.groupBy("model_name")
        .agg(count("*").alias("n_runs"), _best_run().alias("best"))
        .select("model_name", "n_runs", "best.*")
    )


def algorithm_leaderboard(runs: DataFrame) -> DataFrame:
    """Return the number of jobs won and the mean AUC gap to the job winner, per algorithm and month."""
    eligible_runs = runs.filter(nan_to_null("val_auc").isNotNull())
    # Pre-aggregate each job's runs by algorithm so that a very large job cannot skew the join.
    algorithm_stats = eligible_runs.groupBy(
        *JOB_KEY, "algorithm", utc_month("started_at").alias("month_start")
    ).agg(
        count("*").alias("n_runs"),
        avg("val_auc").alias("auc"),
        _best_run().alias("best"),
    )
    winners = get_job_winners(runs).select(*JOB_KEY, "run_id", "val_auc")
    return (
        algorithm_stats.join(winners, list(JOB_KEY))
        .groupBy("algorithm", "month_start")
        .agg(
            F.sum("n_runs").alias("n_runs"),
            expr("count_if(best.run_id = run_id) AS n_wins"),
            expr("sum(n_runs * auc) / sum(n_runs) AS mean_auc"),
            expr("sum(n_runs * greatest(val_auc - auc, 0)) / sum(n_runs) AS mean_gap"),
        )
    )


def _best_run() -> Column:
    """Return an aggregate expression for the best run, which is null if no run has an AUC."""
    auc = nan_to_null("val_auc")
    f1 = nan_to_null("val_f1")
    sort_key = struct(-auc, f1.isNull(), -f1, "job_id", "candidate_no", "run_id")
    run = struct("run_id", "algorithm", "val_auc", f1.alias("val_f1"))
    return min_by(run, when(auc.isNotNull(), sort_key))
