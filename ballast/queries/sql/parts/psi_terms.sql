-- Per `grp`, feature and bin of `binned` (grp, feature, bin, is_new): both counts and the PSI term.
SELECT
    *,
    greatest(n_baseline / all_baseline, 1e-6) AS p,
    greatest(n_new / all_new, 1e-6) AS q,
    CASE WHEN all_baseline > 0 AND all_new > 0 THEN (q - p) * ln(q / p) END AS psi_term
FROM (
    SELECT
        grp, feature, bin,
        count(*) FILTER (NOT is_new) AS n_baseline,
        count(*) FILTER (is_new) AS n_new,
        (sum(n_baseline) OVER (PARTITION BY grp, feature))::BIGINT AS all_baseline,
        (sum(n_new) OVER (PARTITION BY grp, feature))::BIGINT AS all_new
    FROM binned
    GROUP BY grp, feature, bin
)
