SELECT
    model_name,
    algorithm,
    auc AS val_auc,
    f1 AS val_f1,
    row_number() OVER (
        PARTITION BY model_name
        ORDER BY
            auc DESC NULLS LAST,
            f1 DESC,
            list_position(['LogReg', 'RandomForest', 'GBT'], algorithm) NULLS LAST,
            algorithm
    )::INT AS place,
    place = 1 AND auc IS NOT NULL AS is_best
FROM {{candidate_metrics}}
