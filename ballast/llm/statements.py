"""What two of the queries return, stated a second time as DuckDB SQL. The tests compare them."""

FILL_IN_MIDDLE = r"""
WITH drawn AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS tokens,
        len(tokens) AS n,
        [('0x' || substr(sha256('42:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
),
cut AS (
    SELECT
        *,
        least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        coalesce(array_to_string(tokens[1:low], ''), '') AS head,
        coalesce(array_to_string(tokens[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(tokens[high + 1:], ''), '') AS tail,
        CASE
            WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
            WHEN h[4] % 100 < 80 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM drawn
)
SELECT
    doc_id,
    n,
    form,
    CASE WHEN form != 'plain' THEN length(head) END AS prefix_chars,
    CASE WHEN form != 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
        ELSE whole
    END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""

# Runs every order: a document goes at the first step whose filter it fails.
FILTER_INTERACTIONS = r"""
WITH RECURSIVE arrangements(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM arrangements, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
),
texts AS (
    SELECT
        doc_id,
        coalesce(source, '') AS part,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT
        part,
        quality,
        toxic,
        concat(
            CASE WHEN len(words) < 50 THEN 'A' END,
            CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
            CASE WHEN 100 * len(regexp_extract_all(whole, '[A-Z]')) > 5 * length(whole) THEN 'C' END,
            CASE WHEN regexp_matches(whole, '[#$%&*|]') THEN 'D' END,
            CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY whole) THEN 'E' END
        ) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
),
fates AS (
    SELECT
        *,
        filter_order[step] AS letter,
        coalesce(list_position([contains(failed, filter_order[i]) FOR i IN range(1, 6)], true), 6) AS goes_at
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), arrangements, range(1, 6) AS steps(step)
    WHERE length(filter_order) = 5
),
counted AS (
    SELECT
        part,
        filter_order,
        step::INTEGER AS step,
        letter,
        sum(if(goes_at > step, n, 0))::BIGINT AS kept,
        sum(if(goes_at = step, n, 0))::BIGINT AS removed,
        sum(if(goes_at < step AND contains(failed, letter), n, 0))::BIGINT AS redundant,
        sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
        sum(if(goes_at = step AND quality = 1, n, 0))::BIGINT AS good_lost,
        sum(if(goes_at = step AND toxic = 1, n, 0))::BIGINT AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
"""
