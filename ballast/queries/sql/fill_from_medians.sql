WITH known AS (
    SELECT dataset, passenger_id, if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare
    FROM {{raw_passengers}}
)
SELECT
    dataset,
    passenger_id,
    coalesce(age, (SELECT median(age) FROM known WHERE dataset = 'train'), 28) AS age,
    coalesce(fare, (SELECT median(fare) FROM known WHERE dataset = 'train'), 14) AS fare,
    known.age IS NULL AS age_filled,
    known.fare IS NULL AS fare_filled
FROM known
