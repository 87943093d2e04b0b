SELECT request_id, reported_at, survived, received_at, prediction, prediction = survived AS correct
FROM {{answered_requests}} JOIN {{reports}} USING (request_id)
WHERE reported_at BETWEEN received_at AND received_at + INTERVAL 168 HOURS
