-- The passenger features of the rows in `raw`, whose other columns pass through.
SELECT
    *,
    sibsp::BIGINT + parch + 1 AS family_size,
    (sibsp::BIGINT + parch = 0)::INT AS is_alone
FROM (
    SELECT * REPLACE (
        coalesce(pclass, 3) AS pclass,
        CASE WHEN sex = 'male' THEN 1 ELSE 0 END AS sex,
        CASE WHEN NOT isnan(age) THEN age ELSE 28 END AS age,
        coalesce(sibsp, 0) AS sibsp,
        coalesce(parch, 0) AS parch,
        CASE WHEN NOT isnan(fare) THEN fare ELSE 14 END AS fare,
        CASE embarked WHEN 'C' THEN 1 WHEN 'Q' THEN 2 ELSE 0 END AS embarked
    )
    FROM raw
)
