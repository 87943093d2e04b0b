WITH baseline AS {{baseline_values}},
sides AS (SELECT *, feature IN ('age', 'fare') AS is_continuous FROM baseline)
SELECT
    feature,
    CASE WHEN is_continuous THEN bin ELSE rank() OVER (PARTITION BY feature ORDER BY bin) - 1 END::INT
        AS bin_no,
    min(value) AS low,
    max(value) AS high,
    avg(value) AS mean_value,
    count(*) AS n_rows,
    n_rows / sum(n_rows) OVER (PARTITION BY feature) AS share
FROM {{binned_sides}}
GROUP BY feature, is_continuous, bin
