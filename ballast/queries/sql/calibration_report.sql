WITH bins AS (
    SELECT
        model_name,
        algorithm,
        least(floor(10 * score), 9)::INT AS bin_no,
        count(*) AS n_rows,
        avg(score) AS mean_probability,
        avg(survived) AS positive_share
    FROM holdout_scores
    WHERE survived IN (0, 1) AND NOT isnan(score) AND score BETWEEN 0 AND 1
    GROUP BY ALL
)
SELECT
    *,
    sum(abs(mean_probability - positive_share) * n_rows) OVER candidate
        / sum(n_rows) OVER candidate AS calibration_error
FROM bins
WINDOW candidate AS (PARTITION BY model_name, algorithm)
