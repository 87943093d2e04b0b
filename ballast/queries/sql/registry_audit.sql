WITH facts AS (
    SELECT
        versions.*, runs.run_id IS NOT NULL AS has_run, runs.val_auc,
        champion.version_no AS champion_version, champion_auc,
        max(versions.version_no) OVER (PARTITION BY versions.model_name) AS highest
    FROM model_versions AS versions
    LEFT JOIN {{runs}} AS runs USING (run_id)
    JOIN {{champion_lookup}} AS champion ON champion.model_name = versions.model_name
)
SELECT model_name, version_no, finding, stage
FROM facts, (
    VALUES
        ('extra_production', stage = 'Production' AND version_no != champion_version),
        ('missing_run', NOT has_run),
        ('missing_auc', has_run AND val_auc IS NULL),
        ('staged_above_champion', stage = 'Staging' AND val_auc > champion_auc),
        ('no_champion', champion_version IS NULL AND version_no = highest)
) AS checks(finding, applies)
WHERE applies
