WITH to_score AS (
    SELECT *, CASE WHEN received_at < TIMESTAMP '2025-03-17' THEN 'logreg_a' ELSE 'boosted_a' END AS model_dir
    FROM {{checked_requests}}
)
SELECT request_id, model_dir, accepted, prediction FROM {{scores}}
