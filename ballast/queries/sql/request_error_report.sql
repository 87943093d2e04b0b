WITH requests AS (
    SELECT *, count(*) OVER (PARTITION BY caller_id) AS n_requests
    FROM (SELECT DISTINCT * FROM {{checked_requests}})
)
SELECT
    caller_id, problem, count(*) AS n_failed, n_requests, n_failed / n_requests AS failed_share,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT *, unnest(string_split(errors, ',')) AS problem FROM requests WHERE NOT accepted)
GROUP BY caller_id, problem, n_requests
