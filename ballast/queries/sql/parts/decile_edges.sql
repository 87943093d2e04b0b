-- Per feature of `baseline` (feature, value): the distinct values at the nine decile positions.
SELECT feature, list_distinct([ordered[ceil(k * len(ordered) / 10)::BIGINT] FOR k IN range(1, 10)]) AS edges
FROM (SELECT feature, list(value ORDER BY value) AS ordered FROM baseline WHERE value IS NOT NULL GROUP BY 1)
