-- Per id, the last good line of the labeled files and the last of the unlabeled ones.
SELECT * FROM {{delivered_features}}
WHERE passenger_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY has_label, passenger_id ORDER BY delivered_at DESC, file_id DESC, line_no DESC
) = 1
