WITH baseline AS {{baseline_values}},
wide AS {{accepted_requests}},
new AS (SELECT caller_id AS grp, feature, value FROM {{feature_values}}),
sides AS {{paired_sides}}
SELECT grp AS caller_id, feature, n_new, ks, ks > 0.1 AS drifted FROM {{ks}}
