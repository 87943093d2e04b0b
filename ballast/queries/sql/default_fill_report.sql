WITH counts AS (
    SELECT
        dataset,
        column_name,
        count(cells.dataset) AS n_rows,
        count(cells.dataset) FILTER (text IS NULL) AS n_missing,
        count(*) FILTER (
            column_name = 'sex' AND text NOT IN ('male', 'female')
            OR column_name = 'embarked' AND text NOT IN ('S', 'C', 'Q')
        ) AS n_unknown
    FROM unnest(['train', 'test']) AS datasets(dataset)
    CROSS JOIN unnest(['pclass', 'sex', 'age', 'sibsp', 'parch', 'fare', 'embarked']) AS c(column_name)
    LEFT JOIN {{raw_values}} AS cells USING (dataset, column_name)
    GROUP BY dataset, column_name
)
SELECT *, (n_missing + n_unknown) / nullif(n_rows, 0) AS defaulted_share FROM counts
