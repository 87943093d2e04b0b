WITH to_score AS (SELECT *, 'logreg_b' AS model_dir FROM {{labeled_requests}}),
measured AS (SELECT received_at::DATE AS grp, survived AS label, raw_score AS score, prediction FROM {{scores}})
SELECT grp AS request_day, n_rows AS n_labeled, tp, fp, fn, f1 FROM {{group_metrics}}
