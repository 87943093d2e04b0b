-- All columns but the run id, which differs from run to run.
WITH passengers AS {{preprocess_job}},
to_score AS (SELECT passengers.*, model_dir FROM passengers, saved_models WHERE dataset = 'train'),
measured AS (SELECT model_dir AS grp, survived AS label, raw_score AS score, prediction FROM {{scores}})
SELECT
    'labeled_check' AS experiment, model_dir, 'EVALUATE_ON_TEST_DATA' AS run_name,
    auc AS test_auc, coalesce(f1, 0) AS test_f1, NULL::BIGINT AS n_predictions
FROM saved_models LEFT JOIN {{group_metrics}} ON grp = model_dir
UNION ALL
SELECT 'test_scoring', model_dir, 'EVALUATE_ON_TEST_DATA', NULL, NULL, (SELECT count(*) FROM passengers_test)
FROM saved_models
