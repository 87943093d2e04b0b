WITH to_score AS (SELECT * FROM {{checked_requests}}, {{served_model}})
SELECT
    request_id, received_at, accepted, version_no, prediction,
    ['Did not survive', 'Survived'][prediction + 1] AS prediction_label
FROM {{scores}}
