SELECT
    *,
    (
        SELECT count(*) FROM model_versions AS versions
        WHERE versions.model_name = decided.model_name
            AND versions.stage = 'Production' AND decided.stage = 'Production'
    ) AS n_to_archive
FROM (
    SELECT
        model_name, algorithm AS best_model, val_auc, val_f1,
        version_no AS champion_version, champion_auc,
        CASE WHEN val_auc <= champion_auc THEN 'Staging' ELSE 'Production' END AS stage
    FROM {{compare_candidates}} LEFT JOIN {{champion_lookup}} USING (model_name)
    WHERE is_best
) AS decided
