WITH to_score AS (SELECT *, 'boosted_a' AS model_dir FROM {{split_passengers}} WHERE side = 'valid'),
scaled AS MATERIALIZED {{scaled_vectors}},
running AS (
    SELECT
        vector_no,
        (tree_no + 1)::INT AS n_trees,
        sum(tree_weight * leaf_value) OVER (PARTITION BY vector_no ORDER BY tree_no) AS raw_score
    FROM {{leaves}}
),
steps AS (
    SELECT
        n_trees,
        avg(ln(1 + exp(CASE survived WHEN 1 THEN -2 ELSE 2 END * raw_score))) AS log_loss,
        count(*) FILTER (survived = 1 AND raw_score > 0) AS tp,
        count(*) FILTER ((survived = 1) != (raw_score > 0)) AS n_wrong
    FROM {{vectors}} JOIN scaled USING (x) JOIN running USING (vector_no)
    GROUP BY n_trees
)
SELECT
    n_trees,
    log_loss,
    coalesce(2 * tp / nullif(2 * tp + n_wrong, 0), 0) AS f1,
    row_number() OVER (ORDER BY log_loss, n_trees) = 1 AS is_best
FROM steps
