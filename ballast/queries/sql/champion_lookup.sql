WITH champions AS (
    SELECT * FROM model_versions
    WHERE stage = 'Production'
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY created_at DESC, version_no DESC) = 1
)
SELECT names.model_name, version_no, champions.run_id, val_auc AS champion_auc, model_dir
FROM (SELECT DISTINCT model_name FROM model_versions) AS names
LEFT JOIN champions USING (model_name)
LEFT JOIN {{runs}} AS runs ON runs.run_id = champions.run_id
