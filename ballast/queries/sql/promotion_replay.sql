-- Steps through each name's winners one at a time, carrying the champion's AUC along.
WITH RECURSIVE winners AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY job_id) AS version_no
    FROM {{select_best}}
),
steps AS (
    SELECT model_name, job_id, run_id, version_no, val_auc, NULL::DOUBLE AS champion_auc, true AS promoted
    FROM winners WHERE version_no = 1
    UNION ALL
    SELECT
        next.model_name, next.job_id, next.run_id, next.version_no, next.val_auc,
        CASE WHEN steps.promoted THEN steps.val_auc ELSE steps.champion_auc END AS standing,
        next.val_auc > standing
    FROM steps JOIN winners AS next
        ON next.model_name = steps.model_name AND next.version_no = steps.version_no + 1
)
SELECT
    *,
    CASE
        WHEN NOT promoted THEN 'Staging'
        WHEN version_no = max(version_no) FILTER (promoted) OVER (PARTITION BY model_name) THEN 'Production'
        ELSE 'Archived'
    END AS final_stage
FROM steps
