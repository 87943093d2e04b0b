WITH measured AS (
    SELECT struct_pack(model_name, algorithm) AS grp, survived AS label, score, prediction
    FROM holdout_scores
)
SELECT grp.model_name, grp.algorithm, * EXCLUDE (grp) FROM {{group_metrics}}
