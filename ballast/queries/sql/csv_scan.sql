SELECT * EXCLUDE (delivered_at, has_label) FROM {{parsed_lines}}
