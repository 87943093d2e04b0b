WITH raw AS (
    SELECT * REPLACE (
        IF(missing_column = 'pclass', NULL, pclass) AS pclass,
        IF(missing_column = 'sex', NULL, sex) AS sex,
        IF(missing_column = 'age', NULL, age) AS age,
        IF(missing_column = 'sibsp', NULL, sibsp) AS sibsp,
        IF(missing_column = 'parch', NULL, parch) AS parch,
        IF(missing_column = 'fare', NULL, fare) AS fare,
        IF(missing_column = 'embarked', NULL, embarked) AS embarked
    )
    FROM
        passengers_train,
        unnest([NULL, 'pclass', 'sex', 'age', 'sibsp', 'parch', 'fare', 'embarked']) AS t(missing_column)
    WHERE survived IN (0, 1) AND ('0x' || left(md5('42:' || passenger_id), 8))::BIGINT % 10000 >= 8000
),
to_score AS (SELECT * FROM {{feature_rules}}, {{served_model}}),
measured AS (SELECT missing_column AS grp, survived AS label, raw_score AS score, prediction FROM {{scores}})
SELECT grp AS missing_column, n_rows, tp + fp AS n_predicted_positive, auc, f1 FROM {{group_metrics}}
