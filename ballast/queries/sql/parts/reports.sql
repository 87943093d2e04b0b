SELECT DISTINCT request_id, survived, make_timestamp(epoch_us(reported_at)) AS reported_at
FROM request_outcomes
WHERE survived IN (0, 1)
