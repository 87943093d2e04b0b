WITH raw AS (SELECT * FROM {{parsed_lines}} WHERE status = 'ok')
SELECT * FROM {{feature_rules}}
