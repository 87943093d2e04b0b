WITH to_score AS (SELECT DISTINCT *, 'logreg_b' AS model_dir FROM {{checked_requests}})
SELECT
    date_trunc('hour', received_at) AS hour_start,
    count(*) AS n_requests,
    count(*) FILTER (NOT accepted) AS n_rejected,
    count(*) FILTER (probability > 0.5) AS n_survived,
    avg(probability) AS mean_probability
FROM {{scores}}
GROUP BY hour_start
