-- Each distinct `model_dir` and feature list of `to_score`, with the model and the scaled list `z`.
SELECT
    row_number() OVER (ORDER BY model_dir, x) AS vector_no,
    *,
    [CASE WHEN feature_std[i] = 0 THEN 0 ELSE x[i] / feature_std[i] END FOR i IN range(1, 10)] AS z
FROM (SELECT DISTINCT model_dir, x FROM {{vectors}} WHERE x IS NOT NULL)
JOIN saved_models USING (model_dir)
