WITH to_score AS (
    SELECT * FROM {{split_passengers}}, (SELECT model_dir FROM saved_models) WHERE side = 'valid'
),
measured AS (SELECT model_dir AS grp, survived AS label, raw_score AS score, prediction FROM {{scores}}),
models AS (
    SELECT
        model_dir, algorithm, coalesce(n_rows, 0) AS n_valid, auc AS val_auc, coalesce(f1, 0) AS val_f1,
        model_dir IS NOT DISTINCT FROM (SELECT served.model_dir FROM {{served_model}} AS served)
            AS is_champion
    FROM saved_models LEFT JOIN {{group_metrics}} ON grp = model_dir
)
SELECT
    *,
    coalesce(val_auc > coalesce(max(val_auc) FILTER (is_champion) OVER (), -1), false) AS beats_champion
FROM models
