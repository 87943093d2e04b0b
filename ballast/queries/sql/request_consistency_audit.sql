SELECT
    caller_id,
    count(*) AS n_accepted,
    count(*) FILTER (bad_family) AS n_bad_family,
    count(*) FILTER (bad_alone) AS n_bad_alone,
    count(*) FILTER (bad_code) AS n_bad_code,
    count(*) FILTER (bad_family OR bad_alone OR bad_code) AS n_inconsistent
FROM (
    SELECT
        caller_id,
        family_size != sibsp::BIGINT + parch + 1 AS bad_family,
        is_alone != (sibsp::BIGINT + parch = 0)::INT AS bad_alone,
        sex NOT IN (0, 1) OR embarked NOT IN (0, 1, 2) AS bad_code
    FROM {{accepted_requests}}
)
GROUP BY caller_id
