SELECT
    algorithm,
    date_trunc('month', make_timestamp(epoch_us(started_at)))::DATE AS month_start,
    count(*) AS n_runs,
    count(*) FILTER (run.run_id = winner.run_id) AS n_wins,
    avg(run.val_auc) AS mean_auc,
    avg(winner.val_auc - run.val_auc) AS mean_gap
FROM {{runs}} AS run JOIN {{select_best}} AS winner USING (model_name, job_id)
WHERE run.val_auc IS NOT NULL
GROUP BY algorithm, month_start
