-- For every `grp` and feature of `new` (grp, feature, value), its rows and those of `baseline`.
SELECT grp, feature, value, true AS is_new FROM new
UNION ALL
SELECT grp, feature, value, false FROM (SELECT DISTINCT grp FROM new), baseline
