WITH baseline AS {{baseline_values}},
wide AS {{delivered_features}},
new AS (SELECT delivered_at::DATE AS grp, feature, value FROM {{feature_values}}),
sides AS (SELECT *, feature IN ('age', 'fare') AS is_continuous FROM {{paired_sides}})
SELECT grp AS delivery_day, feature, n_baseline, n_new, psi, psi > 0.1 AS drifted FROM {{psi}}
