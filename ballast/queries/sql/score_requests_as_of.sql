WITH released AS (
    SELECT make_timestamp(epoch_us(created_at)) AS released_at, version_no, model_dir
    FROM model_versions AS versions LEFT JOIN training_runs USING (run_id)
    WHERE versions.model_name = 'survival_main' AND stage IN ('Production', 'Archived')
    QUALIFY row_number() OVER (PARTITION BY created_at ORDER BY version_no DESC) = 1
),
to_score AS (SELECT * FROM {{accepted_requests}} ASOF LEFT JOIN released ON received_at >= released_at)
SELECT request_id, version_no, model_dir, prediction FROM {{scores}}
