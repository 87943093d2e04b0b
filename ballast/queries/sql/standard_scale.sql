WITH usable AS (SELECT * FROM {{split_passengers}} WHERE side != 'excluded'),
deviation AS (
    SELECT nullif(stddev_samp(COLUMNS(* EXCLUDE (dataset, passenger_id, survived, side))), 0)
    FROM usable
    WHERE side = 'train'
)
SELECT
    passenger_id,
    side,
    coalesce(usable.pclass / deviation.pclass, 0) AS pclass,
    coalesce(usable.sex / deviation.sex, 0) AS sex,
    coalesce(usable.age / deviation.age, 0) AS age,
    coalesce(usable.sibsp / deviation.sibsp, 0) AS sibsp,
    coalesce(usable.parch / deviation.parch, 0) AS parch,
    coalesce(usable.fare / deviation.fare, 0) AS fare,
    coalesce(usable.embarked / deviation.embarked, 0) AS embarked,
    coalesce(usable.family_size / deviation.family_size, 0) AS family_size,
    coalesce(usable.is_alone / deviation.is_alone, 0) AS is_alone
FROM usable, deviation
