SELECT DISTINCT * EXCLUDE (accepted, errors) FROM {{checked_requests}} WHERE accepted
