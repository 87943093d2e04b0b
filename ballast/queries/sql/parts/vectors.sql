-- The rows of `to_score` with their features as the list `x`; null unless all are finite.
SELECT
    *,
    CASE WHEN isfinite(age) AND isfinite(fare) THEN
        [pclass, sex, age, sibsp, parch, fare, embarked, family_size, is_alone]::DOUBLE[]
    END AS x
FROM to_score
