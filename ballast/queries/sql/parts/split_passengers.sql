SELECT
    *,
    CASE
        WHEN passenger_id IS NULL OR coalesce(survived, -1) NOT IN (0, 1)
            OR isinf(age) OR isinf(fare) THEN 'excluded'
        WHEN ('0x' || left(md5('42:' || passenger_id), 8))::BIGINT % 10000 < 8000 THEN 'train'
        ELSE 'valid'
    END AS side
FROM {{preprocess_job}}
WHERE dataset = 'train'
