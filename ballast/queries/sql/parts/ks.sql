-- Per `grp` and feature of `sides`: the widest gap between the two distribution functions.
SELECT grp, feature, max(all_new)::BIGINT AS n_new, max(abs(baseline_share - new_share)) AS ks
FROM (
    SELECT
        grp,
        feature,
        sum(n_new) OVER whole AS all_new,
        sum(n_new) OVER upto / nullif(all_new, 0) AS new_share,
        sum(n_baseline) OVER upto / nullif(sum(n_baseline) OVER whole, 0) AS baseline_share
    FROM (
        SELECT grp, feature, value, count(*) FILTER (is_new) AS n_new, count(*) - n_new AS n_baseline
        FROM sides WHERE value IS NOT NULL GROUP BY grp, feature, value
    )
    WINDOW whole AS (PARTITION BY grp, feature), upto AS (PARTITION BY grp, feature ORDER BY value)
)
GROUP BY grp, feature
