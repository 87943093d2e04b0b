SELECT
    *,
    CASE
        WHEN missing_columns != '' THEN 'nothing' WHEN has_label THEN 'training' ELSE 'scoring'
    END AS usable_for
FROM (
    SELECT
        file_id,
        len(header)::INT AS n_columns,
        list_contains(header, 'PassengerId') AS has_id,
        list_contains(header, 'Survived') AS has_label,
        coalesce(array_to_string([
            name FOR name IN ['Pclass', 'Sex', 'Age', 'SibSp', 'Parch', 'Fare', 'Embarked']
            IF NOT list_contains(header, name)
        ], ','), '') AS missing_columns
    FROM {{file_lines}}
    WHERE line_no = 1
)
