-- Each accepted request once, with the scores of the logistic model that the streams serve.
WITH to_score AS (SELECT *, 'logreg_b' AS model_dir FROM {{accepted_requests}})
SELECT * FROM {{scores}}
