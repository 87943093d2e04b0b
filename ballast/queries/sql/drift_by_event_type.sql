WITH sides AS (
    SELECT
        1 AS grp, event_type AS feature, if(isnan(value), NULL, value) AS value,
        ts >= TIMESTAMP '2024-01-16' AS is_new, true AS is_continuous
    FROM events WHERE ts IS NOT NULL
),
baseline AS (SELECT * FROM sides WHERE NOT is_new)
SELECT
    stability.feature AS event_type, n_baseline, stability.n_new, psi, ks,
    coalesce(psi > 0.1 OR ks > 0.1, false) AS drifted
FROM {{psi}} AS stability
LEFT JOIN {{ks}} AS distance ON distance.feature IS NOT DISTINCT FROM stability.feature
