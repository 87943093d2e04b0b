SELECT DISTINCT
    model_name,
    algorithm,
    score AS threshold,
    count(*) FILTER (survived = 1) OVER at_or_above AS tp,
    count(*) FILTER (survived = 0) OVER at_or_above AS fp,
    tp / nullif(count(*) FILTER (survived = 1) OVER candidate, 0) AS tpr,
    fp / nullif(count(*) FILTER (survived = 0) OVER candidate, 0) AS fpr,
    tp / (tp + fp) AS precision
FROM holdout_scores
WHERE survived IN (0, 1) AND NOT isnan(score)
WINDOW
    candidate AS (PARTITION BY model_name, algorithm),
    at_or_above AS (PARTITION BY model_name, algorithm ORDER BY score DESC)
