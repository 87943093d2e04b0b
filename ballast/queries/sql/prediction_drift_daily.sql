WITH to_score AS (SELECT *, 'logreg_b' AS model_dir FROM {{preprocess_job}} WHERE dataset = 'train'),
baseline AS (SELECT 1 AS feature, probability AS value FROM {{scores}} WHERE probability IS NOT NULL),
new AS (SELECT received_at::DATE AS grp, 1 AS feature, probability AS value FROM {{answered_requests}}),
binned AS (SELECT *, least(floor(10 * value), 9) AS bin FROM {{paired_sides}}),
shares AS (
    SELECT
        grp,
        count(*) FILTER (is_new) AS n_new,
        avg((value > 0.5)::INT) FILTER (is_new) AS positive_share,
        avg((value > 0.5)::INT) FILTER (NOT is_new) AS baseline_share
    FROM binned GROUP BY grp
)
SELECT grp AS request_day, n_new, positive_share, baseline_share, psi, psi > 0.1 AS drifted
FROM shares JOIN (SELECT grp, sum(psi_term) AS psi FROM {{psi_terms}} GROUP BY grp) USING (grp)
