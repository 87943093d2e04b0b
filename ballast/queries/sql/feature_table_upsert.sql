WITH changes AS (SELECT * FROM {{last_deliveries}} WHERE has_label)
SELECT * EXCLUDE (dataset), NULL::BIGINT AS file_id
FROM {{preprocess_job}} ANTI JOIN changes USING (passenger_id)
WHERE dataset = 'train'
UNION ALL
SELECT
    passenger_id,
    pclass, sex, age, sibsp, parch, fare, embarked, family_size, is_alone, survived, file_id
FROM changes
