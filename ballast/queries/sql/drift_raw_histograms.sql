WITH sides AS (
    SELECT
        column_name AS feature, text, number AS value, dataset = 'test' AS is_new,
        column_name IN ('age', 'fare') AS is_continuous
    FROM {{raw_values}}
),
baseline AS (SELECT * FROM sides WHERE NOT is_new),
binned AS (
    SELECT 1 AS grp, feature, is_new, coalesce('bin=' || bin::INT, 'value=' || text, 'missing') AS bin
    FROM {{binned_sides}}
)
SELECT
    feature AS column_name, bin, n_baseline, n_new, psi_term,
    sum(psi_term) OVER (PARTITION BY feature) AS psi, psi > 0.1 AS drifted
FROM {{psi_terms}}
