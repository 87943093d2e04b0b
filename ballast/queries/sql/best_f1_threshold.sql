WITH candidates AS (
    SELECT
        model_name,
        algorithm,
        count(*) FILTER (survived = 1) AS n_positive,
        2 * count(*) FILTER (survived = 1 AND score > 0.5) / (n_positive + count(*) FILTER (score > 0.5))
            AS default_f1
    FROM holdout_scores
    WHERE survived IN (0, 1) AND NOT isnan(score)
    GROUP BY model_name, algorithm
    HAVING n_positive > 0
)
SELECT
    model_name, algorithm, threshold AS best_threshold, 2 * tp / (tp + fp + n_positive) AS best_f1,
    tp, fp, n_positive - tp AS fn, default_f1
FROM {{roc_curve}} JOIN candidates USING (model_name, algorithm)
QUALIFY row_number() OVER (PARTITION BY model_name, algorithm ORDER BY best_f1 DESC, threshold DESC) = 1
