SELECT * REPLACE (
    if(isnan(val_auc), NULL, val_auc) AS val_auc,
    if(isnan(val_f1), NULL, val_f1) AS val_f1
)
FROM training_runs
