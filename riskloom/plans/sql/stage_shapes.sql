WITH widths AS (
    SELECT
        24 + count(*) FILTER (table_name = 'application') AS own,
        87 + count(*) FILTER (table_name IN ('bureau', 'bureau_balance')) AS credits,
        90 + count(*) FILTER (table_name = 'previous_application') AS earlier,
        8 + count(*) FILTER (table_name = 'pos_cash_bal') AS loans,
        46 + 5 * count(*) FILTER (table_name = 'credit_card_bal') AS cards,
        own + credits + earlier + loans + 26 + cards AS whole
    FROM {{category_vocabulary}}
),
stages (stage_name, row_count, column_count) AS (
    SELECT 'train_input', count(*), (SELECT count(*) FROM (DESCRIBE application_train)) FROM application_train
    UNION ALL SELECT 'test_input', count(*), (SELECT count(*) FROM (DESCRIBE application_test)) FROM application_test
    UNION ALL SELECT 'bureau', count(DISTINCT sk_id_curr), (SELECT credits FROM widths) FROM bureau
    UNION ALL SELECT 'previous_application', count(DISTINCT sk_id_curr), (SELECT earlier FROM widths)
        FROM previous_application
    UNION ALL SELECT 'pos_cash_bal', count(DISTINCT sk_id_curr), (SELECT loans FROM widths) FROM pos_cash_bal
    UNION ALL SELECT 'installments_payments', count(DISTINCT sk_id_curr), 26 FROM installments_payments
    UNION ALL SELECT 'credit_card_bal', count(DISTINCT sk_id_curr), (SELECT cards FROM widths) FROM credit_card_bal
    UNION ALL SELECT 'labelled', count(target), (SELECT whole FROM widths) FROM application_train
    UNION ALL SELECT 'unlabelled', count(*) - count(target), (SELECT whole FROM widths) FROM {{applicants}}
)
SELECT * REPLACE (column_count::INT AS column_count) FROM stages
