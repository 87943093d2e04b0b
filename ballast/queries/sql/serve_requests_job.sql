SELECT * EXCLUDE (received_at) FROM {{serve_stream_job}}
