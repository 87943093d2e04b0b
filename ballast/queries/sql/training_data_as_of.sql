WITH halfway AS (
    SELECT make_timestamp((epoch_us(min(delivered_at)) + epoch_us(max(delivered_at))) // 2) AS moment
    FROM manifest_files
)
SELECT * EXCLUDE (valid_from, valid_to, moment)
FROM {{training_data_history}}, halfway
WHERE coalesce(valid_from <= moment, true) AND coalesce(moment < valid_to, true)
