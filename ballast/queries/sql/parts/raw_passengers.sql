SELECT 'train' AS dataset, * FROM passengers_train
UNION ALL BY NAME
SELECT 'test' AS dataset, * FROM passengers_test
