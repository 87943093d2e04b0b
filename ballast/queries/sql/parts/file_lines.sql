-- Every line of every file. `fields` is null if the line is empty or badly quoted.
WITH lines AS (
    SELECT file_id, delivered_at, generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS line
    FROM (SELECT *, string_split_regex(csv_text, '\r?\n') AS parts FROM manifest_files)
),
split AS (
    SELECT
        *,
        CASE WHEN line != '' AND regexp_full_match(line || ',', '(("([^"]|"")*")?([^",]|"[^",]*")*,)+') THEN [
            CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '((?:"(?:[^"]|"")*")?(?:[^",]|"[^",]*")*),', 1)
        ] END AS fields
    FROM lines
)
SELECT split.*, first.line AS header_line, coalesce(first.fields, []) AS header
FROM split JOIN split AS first ON first.file_id = split.file_id AND first.line_no = 1
