-- The rows of `to_score` with the scores of the saved model that their `model_dir` names.
WITH scaled AS MATERIALIZED {{scaled_vectors}},
tree_sums AS (
    SELECT
        vector_no,
        count(*) AS n_trees,
        sum(leaf_value ORDER BY tree_no) AS votes,
        sum(tree_weight * leaf_value ORDER BY tree_no) AS steps
    FROM {{leaves}}
    GROUP BY vector_no
),
scores AS (
    SELECT
        model_dir,
        x,
        CASE algorithm
            WHEN 'RandomForest' THEN votes
            WHEN 'GBT' THEN steps
            ELSE intercept + list_sum([coefficients[i] * z[i] FOR i IN range(1, 10)])
        END AS raw_score,
        CASE algorithm
            WHEN 'RandomForest' THEN raw_score / n_trees
            WHEN 'GBT' THEN 1 / (1 + exp(-2 * raw_score))
            ELSE 1 / (1 + exp(-raw_score))
        END AS probability
    FROM scaled LEFT JOIN tree_sums USING (vector_no)
)
SELECT *, (probability > 0.5)::INT AS prediction
FROM {{vectors}} LEFT JOIN scores USING (model_dir, x)
