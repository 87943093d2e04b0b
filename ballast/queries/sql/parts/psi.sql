-- Per `grp` and feature of `sides`: both sizes and the PSI.
WITH binned AS {{binned_sides}}
SELECT grp, feature, max(all_baseline) AS n_baseline, max(all_new) AS n_new, sum(psi_term) AS psi
FROM {{psi_terms}}
GROUP BY grp, feature
