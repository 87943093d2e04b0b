WITH to_score AS (SELECT * FROM {{labeled_requests}}, (SELECT model_dir FROM saved_models)),
measured AS (
    SELECT
        struct_pack(model_dir, week_start := date_trunc('week', received_at)::DATE) AS grp,
        survived AS label, raw_score AS score, prediction
    FROM {{scores}}
)
SELECT grp.model_dir, grp.week_start, n_rows AS n_labeled, n_positive, auc, f1 FROM {{group_metrics}}
