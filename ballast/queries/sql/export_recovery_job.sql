SELECT phase, algorithm AS best_model, val_auc, val_f1, n_valid, val_auc AS loaded_auc, val_f1 AS loaded_f1
FROM (VALUES ('first', 'logreg_a'), ('stopped', 'logreg_a'), ('rerun', 'forest_a')) AS phases(phase, model_dir)
JOIN {{rescore_saved_models}} USING (model_dir)
