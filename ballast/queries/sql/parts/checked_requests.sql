-- Every logged request with its verdict. Times are in UTC.
WITH objects AS (
    -- DuckDB also reads NaN, Infinity and trailing commas, which standard JSON does not allow.
    SELECT
        *,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]'
        ) THEN body::JSON END AS object
    FROM score_requests
),
members AS (
    SELECT
        *,
        ['Pclass', 'Sex', 'Age', 'SibSp', 'Parch', 'Fare', 'Embarked', 'FamilySize', 'IsAlone'] AS names,
        list_reverse(json_keys(object)) AS keys,
        list_reverse(json_extract(object, '$.*')) AS items
    FROM objects
),
numbers AS (
    SELECT
        *,
        [
            CASE
                WHEN json_type(item) = 'BOOLEAN' THEN item::BOOLEAN::DOUBLE
                WHEN regexp_full_match(item ->> '$', ' *-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
                    THEN try_cast(trim(item ->> '$') AS DOUBLE)
            END
            FOR item IN [items[list_position(keys, name)] FOR name IN names]
        ] AS v
    FROM members
),
judged AS (
    SELECT
        *,
        CASE WHEN object IS NULL THEN 'body' ELSE coalesce(array_to_string([
            names[i] FOR i IN range(1, 10)
            IF NOT coalesce(isfinite(v[i]) AND (
                names[i] IN ('Age', 'Fare') OR v[i] = floor(v[i]) AND v[i] BETWEEN -2147483648 AND 2147483647
            ), false)
        ], ','), '') END AS errors
    FROM numbers
)
SELECT
    request_id, make_timestamp(epoch_us(received_at)) AS received_at, caller_id,
    errors = '' AS accepted, errors,
    good[1]::INT AS pclass, good[2]::INT AS sex, good[3] AS age, good[4]::INT AS sibsp,
    good[5]::INT AS parch, good[6] AS fare, good[7]::INT AS embarked,
    good[8]::INT AS family_size, good[9]::INT AS is_alone
FROM (SELECT *, CASE WHEN errors = '' THEN v END AS good FROM judged)
