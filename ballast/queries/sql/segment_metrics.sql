WITH named AS (
    SELECT
        *,
        'pclass=' || coalesce(pclass::VARCHAR, 'null') AS by_class,
        'sex=' || coalesce(sex::VARCHAR, 'null') AS by_sex
    FROM holdout_scores
),
measured AS (
    SELECT struct_pack(model_name, algorithm, segment) AS grp, survived AS label, score, prediction
    FROM (SELECT *, unnest(['all', by_class, by_sex, by_class || ',' || by_sex]) AS segment FROM named)
)
SELECT grp.model_name, grp.algorithm, grp.segment, n_rows, auc, f1 FROM {{group_metrics}}
