-- Per `grp` of `measured` (grp, label, score, prediction): counts, F1, and the AUC from mean ranks.
WITH flagged AS (
    SELECT *, coalesce(label IN (0, 1) AND NOT isnan(score), false) AS is_ranked FROM measured
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY grp, is_ranked ORDER BY score)
            + (count(*) OVER (PARTITION BY grp, is_ranked, score) - 1) / 2 AS mean_rank
    FROM flagged
)
SELECT
    grp,
    count(*) AS n_rows,
    count(*) FILTER (is_ranked AND label = 1) AS n_positive,
    count(*) FILTER (is_ranked AND label = 0) AS n_negative,
    (sum(mean_rank) FILTER (is_ranked AND label = 1) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS auc,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM ranked
GROUP BY grp
