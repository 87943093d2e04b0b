SELECT model_name, algorithm, n_positive, n_negative, auc FROM {{candidate_metrics}}
