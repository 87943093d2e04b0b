WITH wide AS (SELECT * FROM {{preprocess_job}} WHERE dataset = 'train')
SELECT feature, value FROM {{feature_values}}
