WITH versions AS (
    SELECT * EXCLUDE (dataset), NULL::BIGINT AS file_id, NULL::TIMESTAMP AS valid_from
    FROM {{preprocess_job}}
    WHERE dataset = 'train'
    UNION ALL
    SELECT
        passenger_id, pclass, sex, age, sibsp, parch, fare, embarked, family_size, is_alone, survived,
        file_id, make_timestamp(epoch_us(delivered_at))
    FROM {{delivered_features}}
    WHERE has_label AND passenger_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY passenger_id, delivered_at ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT
    *,
    (
        SELECT min(later.valid_from) FROM versions AS later
        WHERE later.passenger_id = versions.passenger_id
            AND (later.valid_from > versions.valid_from OR versions.valid_from IS NULL)
    ) AS valid_to
FROM versions
