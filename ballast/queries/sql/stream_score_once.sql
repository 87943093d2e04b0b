SELECT
    request_id, caller_id, received_at, prediction,
    ['Did not survive', 'Survived'][prediction + 1] AS prediction_label
FROM {{answered_requests}}
