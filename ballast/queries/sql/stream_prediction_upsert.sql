WITH changes AS (SELECT * FROM {{last_deliveries}} WHERE NOT has_label),
to_score AS (
    SELECT *, 'logreg_b' AS model_dir
    FROM (
        SELECT * FROM {{preprocess_job}} ANTI JOIN changes USING (passenger_id) WHERE dataset = 'test'
        UNION ALL BY NAME
        SELECT * FROM changes
    )
)
SELECT passenger_id, probability, prediction, file_id FROM {{scores}}
