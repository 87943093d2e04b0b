SELECT
    file_id, line_no, CASE WHEN has_label THEN 'train' ELSE 'test' END AS dataset, passenger_id,
    pclass, sex, age, sibsp, parch, fare, embarked, family_size, is_alone, survived
FROM {{delivered_features}}
