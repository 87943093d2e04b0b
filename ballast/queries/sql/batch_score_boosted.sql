WITH to_score AS (SELECT *, 'boosted_a' AS model_dir FROM {{preprocess_job}} WHERE dataset = 'test')
SELECT passenger_id, raw_score, probability, prediction FROM {{scores}}
