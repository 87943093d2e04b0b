SELECT * EXCLUDE (received_at, caller_id) FROM {{checked_requests}}
