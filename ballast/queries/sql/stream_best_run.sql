SELECT model_name, count(*) OVER (PARTITION BY model_name) AS n_runs, run_id, algorithm, val_auc, val_f1
FROM {{runs}}
WHERE run_status = 'FINISHED' AND val_auc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY model_name ORDER BY val_auc DESC, val_f1 DESC NULLS LAST, job_id, candidate_no, run_id
) = 1
