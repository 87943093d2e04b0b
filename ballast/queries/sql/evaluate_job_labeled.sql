WITH to_score AS (SELECT *, 'boosted_a' AS model_dir FROM {{preprocess_job}} WHERE dataset = 'train'),
measured AS (SELECT 1 AS grp, survived AS label, raw_score AS score, prediction FROM {{scores}})
SELECT
    coalesce(max(n_rows), 0) AS n_predictions,
    coalesce(max(n_positive + n_negative), 0) AS n_labeled,
    max(auc) AS test_auc,
    coalesce(max(f1), 0) AS test_f1
FROM {{group_metrics}}
