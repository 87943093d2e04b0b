-- The exact figures that the weekly estimate is held against.
WITH baseline AS {{baseline_values}},
wide AS {{accepted_requests}},
new AS (SELECT date_trunc('week', received_at)::DATE AS grp, feature, value FROM {{feature_values}}),
sides AS {{paired_sides}}
SELECT grp AS week_start, feature, n_new, ks FROM {{ks}}
