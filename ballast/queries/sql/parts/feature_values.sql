-- The rows of `wide`, once per feature, with its name as `feature` and its `value`.
SELECT
    *,
    unnest([
        'pclass', 'sex', 'age', 'sibsp', 'parch', 'fare', 'embarked', 'family_size', 'is_alone'
    ]) AS feature,
    unnest([pclass, sex, age, sibsp, parch, fare, embarked, family_size, is_alone]::DOUBLE[]) AS value
FROM wide
