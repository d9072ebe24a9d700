WITH children (child_table, key_column, id, copy_no) AS (
    SELECT 'bureau', 'sk_id_curr', sk_id_curr, row_number() OVER (PARTITION BY t)
    FROM bureau AS t
    UNION ALL
    SELECT 'previous_application', 'sk_id_curr', sk_id_curr, row_number() OVER (PARTITION BY t)
    FROM previous_application AS t
    UNION ALL
    SELECT 'pos_cash_bal', 'sk_id_curr', sk_id_curr, row_number() OVER (PARTITION BY t)
    FROM pos_cash_bal AS t
    UNION ALL
    SELECT 'installments_payments', 'sk_id_curr', sk_id_curr, row_number() OVER (PARTITION BY t)
    FROM installments_payments AS t
    UNION ALL
    SELECT 'credit_card_bal', 'sk_id_curr', sk_id_curr, row_number() OVER (PARTITION BY t)
    FROM credit_card_bal AS t
    UNION ALL
    SELECT 'bureau_balance', 'sk_id_bureau', sk_id_bureau, row_number() OVER (PARTITION BY t)
    FROM bureau_balance AS t
    UNION ALL
    SELECT 'pos_cash_bal', 'sk_id_prev', sk_id_prev, row_number() OVER (PARTITION BY t)
    FROM pos_cash_bal AS t
    UNION ALL
    SELECT 'installments_payments', 'sk_id_prev', sk_id_prev, row_number() OVER (PARTITION BY t)
    FROM installments_payments AS t
    UNION ALL
    SELECT 'credit_card_bal', 'sk_id_prev', sk_id_prev, row_number() OVER (PARTITION BY t)
    FROM credit_card_bal AS t
),
parents (key_column, id) AS (
    SELECT 'sk_id_curr', sk_id_curr FROM {{applicants}}
    UNION SELECT 'sk_id_bureau', sk_id_bureau FROM bureau
    UNION SELECT 'sk_id_prev', sk_id_prev FROM previous_application
),
per_key AS (
    SELECT child_table, key_column, id, count(*) AS n, count_if(copy_no > 1) AS repeats, count(parents.id) > 0 AS known
    FROM children LEFT JOIN parents USING (key_column, id)
    GROUP BY ALL
)
SELECT
    child_table,
    key_column,
    sum(n)::BIGINT AS row_count,
    sum(if(id IS NULL, n, 0))::BIGINT AS null_key_rows,
    sum(if(id IS NULL OR known, 0, n))::BIGINT AS orphan_rows,
    count(id) FILTER (NOT known) AS orphan_keys,
    (SELECT count(*) FROM parents WHERE key_column = per_key.key_column) - count(*) FILTER (known) AS childless_parents,
    max(if(id IS NULL, 0, n)) AS max_rows_per_key,
    sum(repeats)::BIGINT AS repeated_rows
FROM per_key
GROUP BY child_table, key_column
