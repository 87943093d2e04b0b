-- Each row's share of the other class that scores lower, ties counting half; then its variances.
WITH shares AS (
    SELECT
        model_name,
        algorithm,
        survived,
        (count(*) OVER (candidate ORDER BY score) + rank() OVER (candidate ORDER BY score)
            - count(*) OVER (class ORDER BY score) - rank() OVER (class ORDER BY score))
            / nullif(2 * (count(*) OVER candidate - count(*) OVER class), 0) AS share
    FROM holdout_scores
    WHERE survived IN (0, 1) AND NOT isnan(score)
    WINDOW
        candidate AS (PARTITION BY model_name, algorithm),
        class AS (PARTITION BY model_name, algorithm, survived)
),
errors AS (
    SELECT
        model_name,
        algorithm,
        sqrt(
            var_samp(share) FILTER (survived = 1) / count(*) FILTER (survived = 1)
            + var_samp(share) FILTER (survived = 0) / count(*) FILTER (survived = 0)
        ) AS std_error
    FROM shares
    GROUP BY ALL
),
champions AS (
    SELECT
        champion.model_name,
        champion_auc,
        CASE WHEN n_valid_positive > 0 AND n_valid > n_valid_positive AND champion_auc BETWEEN 0 AND 1 THEN sqrt(
            champion_auc * (1 - champion_auc) / n_valid_positive / (n_valid - n_valid_positive) * (
                1 + (n_valid / 2 - 1) * ((1 - champion_auc) / (2 - champion_auc) + champion_auc / (1 + champion_auc))
            )
        ) END AS champion_error
    FROM {{champion_lookup}} AS champion
    LEFT JOIN training_runs USING (run_id)
    LEFT JOIN training_splits USING (job_id)
),
margins AS (
    SELECT
        model_name, algorithm, n_positive, n_negative, auc, std_error, champion_auc, champion_error,
        champion_auc * (1 - champion_auc) / nullif(n_positive * n_negative, 0) * (
            1 + ((n_positive + n_negative) / 2 - 1)
            * ((1 - champion_auc) / (2 - champion_auc) + champion_auc / (1 + champion_auc))
        ) AS variance_if_equal,
        CASE WHEN std_error + champion_auc IS NOT NULL
            THEN 1.96 * sqrt(greatest(std_error ** 2, variance_if_equal) + coalesce(champion_error, 0) ** 2)
        END AS noise
    FROM {{roc_auc}}
    LEFT JOIN errors USING (model_name, algorithm)
    LEFT JOIN champions USING (model_name)
)
SELECT
    * EXCLUDE (variance_if_equal),
    CASE
        WHEN abs(auc - champion_auc) <= noise THEN 'unclear'
        WHEN auc - champion_auc > noise THEN 'better'
        WHEN champion_auc - auc > noise THEN 'worse'
    END AS verdict
FROM margins
