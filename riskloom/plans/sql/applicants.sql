-- Both application tables as one.
SELECT 'train' AS origin, * FROM application_train
UNION ALL BY NAME
SELECT 'test' AS origin, * FROM application_test
