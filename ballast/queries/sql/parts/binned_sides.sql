-- The rows of `sides` with their `bin`: a decile for the features in `edges`, else the value.
SELECT
    sides.*,
    CASE
        WHEN value IS NULL OR NOT is_continuous THEN value
        ELSE len([edge FOR edge IN coalesce(edges, []) IF edge < value])
    END AS bin
FROM sides LEFT JOIN {{decile_edges}} AS cuts ON cuts.feature IS NOT DISTINCT FROM sides.feature
