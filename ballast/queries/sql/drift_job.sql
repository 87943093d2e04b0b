WITH wide AS {{preprocess_job}},
sides AS (
    SELECT 1 AS grp, feature, value, dataset = 'test' AS is_new, feature IN ('age', 'fare') AS is_continuous
    FROM {{feature_values}}
),
baseline AS (SELECT * FROM sides WHERE NOT is_new)
SELECT
    feature, coalesce(n_baseline, 0) AS n_baseline, coalesce(stability.n_new, 0) AS n_new,
    psi, ks, psi > 0.1 OR ks > 0.1 AS drifted
FROM unnest([
    'pclass', 'sex', 'age', 'sibsp', 'parch', 'fare', 'embarked', 'family_size', 'is_alone'
]) AS features(feature)
LEFT JOIN {{psi}} AS stability USING (feature)
LEFT JOIN {{ks}} USING (feature)
