WITH baseline AS {{baseline_values}},
wide AS {{accepted_requests}},
new AS (SELECT received_at::DATE AS grp, feature, value FROM {{feature_values}}),
sides AS (SELECT *, feature IN ('age', 'fare') AS is_continuous FROM {{paired_sides}})
SELECT grp AS request_day, feature, n_new, psi, psi > 0.1 AS drifted FROM {{psi}}
