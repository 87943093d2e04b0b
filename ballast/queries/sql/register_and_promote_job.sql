WITH latest AS (
    SELECT * FROM {{select_best}} QUALIFY job_id = max(job_id) OVER (PARTITION BY model_name)
),
registered AS (SELECT model_name, job_id FROM model_versions JOIN training_runs USING (model_name, run_id)),
added AS (
    SELECT
        model_name,
        coalesce(highest, 0) + 1 AS version_no,
        latest.run_id,
        CASE WHEN val_auc <= champion_auc THEN 'Staging' ELSE 'Production' END AS stage,
        'added' AS change
    FROM latest
    ANTI JOIN registered USING (model_name, job_id)
    LEFT JOIN {{champion_lookup}} USING (model_name)
    LEFT JOIN (SELECT model_name, max(version_no) AS highest FROM model_versions GROUP BY 1) USING (model_name)
)
SELECT * FROM added
UNION ALL
SELECT
    model_name, version_no, run_id,
    CASE WHEN replaced THEN 'Archived' ELSE stage END,
    CASE WHEN replaced THEN 'archived' ELSE 'kept' END
FROM (
    SELECT
        *,
        stage = 'Production'
            AND model_name IN (SELECT model_name FROM added WHERE added.stage = 'Production') AS replaced
    FROM model_versions
)
