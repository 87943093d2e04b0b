WITH lines AS {{file_lines}},
names AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
    FROM lines WHERE line_no = 1
),
cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS text
    FROM lines WHERE line != header_line AND len(fields) = len(header)
),
fits AS (
    SELECT
        *,
        regexp_full_match(text, '[+-]?[0-9]+') AS is_whole,
        regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(try_cast(text AS DOUBLE)), false) AS is_decimal
    FROM cells
)
SELECT
    file_id,
    names.column_no,
    column_name,
    CASE
        WHEN bool_and(is_whole AND try_cast(text AS INT) IS NOT NULL) FILTER (text != '') THEN 'int'
        WHEN bool_and(is_whole AND try_cast(text AS BIGINT) IS NOT NULL) FILTER (text != '') THEN 'bigint'
        WHEN bool_and(is_decimal) FILTER (text != '') THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (text != '') AS n_values,
    count(*) FILTER (text = '') AS n_empty
FROM names LEFT JOIN fits USING (file_id, column_no)
GROUP BY file_id, names.column_no, column_name
