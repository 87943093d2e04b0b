-- For each row of `scaled`, the leaf that it reaches in every tree of its model.
WITH RECURSIVE walk AS (
    SELECT vector_no, model_dir, tree_no, node_no
    FROM scaled JOIN tree_nodes USING (model_dir)
    WHERE node_no = 0
    UNION ALL
    SELECT
        vector_no, model_dir, tree_no,
        CASE WHEN z[feature_no + 1] <= split_at THEN left_no ELSE right_no END
    FROM walk
    JOIN tree_nodes USING (model_dir, tree_no, node_no)
    JOIN (SELECT vector_no, z FROM scaled) USING (vector_no)
    WHERE feature_no >= 0
)
SELECT vector_no, tree_no, tree_weight, leaf_value
FROM walk JOIN tree_nodes USING (model_dir, tree_no, node_no)
WHERE feature_no < 0
