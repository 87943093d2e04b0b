SELECT
    model_name, job_id, run_id, algorithm AS best_model, val_auc, val_f1,
    count(*) OVER job AS n_candidates
FROM {{runs}}
WINDOW job AS (PARTITION BY model_name, job_id)
QUALIFY val_auc IS NOT NULL
    AND bool_and(run_status = 'FINISHED') OVER job
    AND row_number() OVER (
        job ORDER BY val_auc DESC NULLS LAST, val_f1 DESC NULLS LAST, candidate_no, run_id
    ) = 1
