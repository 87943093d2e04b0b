SELECT
    model_name, algorithm, n_rows, tp, fp, fn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    f1
FROM {{candidate_metrics}}
