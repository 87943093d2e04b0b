WITH newest AS (
    SELECT stage, model_dir
    FROM model_versions AS versions LEFT JOIN training_runs USING (run_id)
    WHERE versions.model_name = 'survival_main' AND stage IN ('Production', 'Staging')
    QUALIFY row_number() OVER (PARTITION BY stage ORDER BY created_at DESC, version_no DESC) = 1
),
to_score AS (SELECT * FROM {{accepted_requests}}, newest),
scored AS (SELECT * FROM {{scores}} WHERE probability IS NOT NULL)
SELECT
    production.received_at::DATE AS request_day,
    count(*) AS n_requests,
    count(*) FILTER (production.prediction = 1) AS n_production_positive,
    count(*) FILTER (staging.prediction = 1) AS n_staging_positive,
    count(*) FILTER (production.prediction != staging.prediction) AS n_disagree,
    avg(abs(production.probability - staging.probability)) AS mean_gap
FROM scored AS production JOIN scored AS staging USING (request_id)
WHERE production.stage = 'Production' AND staging.stage = 'Staging'
GROUP BY request_day
