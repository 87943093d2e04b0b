WITH raw AS {{raw_passengers}}
SELECT
    dataset, passenger_id,
    pclass, sex, age, sibsp, parch, fare, embarked, family_size, is_alone, survived
FROM {{feature_rules}}
