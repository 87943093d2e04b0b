WITH picked AS (
    SELECT
        *,
        [
            nullif(fields[list_position(header, name)], '')
            FOR name IN [
                'PassengerId', 'Survived', 'Pclass', 'SibSp', 'Parch', 'Age', 'Fare',
                'Name', 'Sex', 'Embarked'
            ]
        ] AS v
    FROM {{file_lines}}
    WHERE line_no > 1 AND line != ''
),
judged AS (
    SELECT
        *,
        CASE
            WHEN NOT list_has_all(header, ['Pclass', 'Sex', 'Age', 'SibSp', 'Parch', 'Fare', 'Embarked'])
                THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
            WHEN list_bool_or([NOT regexp_full_match(x, '[+-]?[0-9]+') FOR x IN v[1:5]])
                OR v[1] IS NOT NULL AND try_cast(v[1] AS BIGINT) IS NULL
                OR list_bool_or([x IS NOT NULL AND try_cast(x AS INT) IS NULL FOR x IN v[2:5]])
                OR list_bool_or([
                    NOT regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    OR x IS NOT NULL AND NOT coalesce(isfinite(try_cast(x AS DOUBLE)), false)
                    FOR x IN v[6:7]
                ])
                THEN 'bad_value'
            ELSE 'ok'
        END AS status
    FROM picked
)
SELECT
    file_id, line_no, status,
    good[1]::BIGINT AS passenger_id, good[2]::INT AS survived, good[3]::INT AS pclass,
    good[8] AS full_name, good[9] AS sex, good[6]::DOUBLE AS age,
    good[4]::INT AS sibsp, good[5]::INT AS parch, good[7]::DOUBLE AS fare, good[10] AS embarked,
    delivered_at, list_contains(header, 'Survived') AS has_label
FROM (SELECT *, CASE WHEN status = 'ok' THEN v END AS good FROM judged)
