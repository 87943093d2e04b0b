WITH to_score AS (SELECT *, 'logreg_b' AS model_dir FROM {{delivered_features}}),
measured AS (
    SELECT struct_pack(file_id, has_label) AS grp, survived AS label, raw_score AS score, prediction
    FROM {{scores}}
)
SELECT
    grp.file_id, grp.has_label, n_rows AS n_predictions,
    auc AS test_auc, CASE WHEN grp.has_label THEN f1 END AS test_f1
FROM {{group_metrics}}
