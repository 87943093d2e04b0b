SELECT * EXCLUDE (caller_id)
FROM {{accepted_requests}} JOIN {{reports}} USING (request_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reported_at DESC, survived DESC) = 1
