WITH cells AS (
    SELECT 'application' AS table_name, column_name, level
    FROM {{applicants}} UNPIVOT INCLUDE NULLS (level FOR column_name IN (
        name_k_type, name_income_type, name_education_type, name_family_stat, occupation_type, organization_type
    ))
    UNION ALL
    SELECT 'bureau' AS table_name, column_name, level
    FROM bureau UNPIVOT INCLUDE NULLS (level FOR column_name IN (
        cred_active, cred_currency, cred_type
    ))
    UNION ALL
    SELECT 'bureau_balance' AS table_name, column_name, level
    FROM bureau_balance UNPIVOT INCLUDE NULLS (level FOR column_name IN (
        status
    ))
    UNION ALL
    SELECT 'previous_application' AS table_name, column_name, level
    FROM previous_application UNPIVOT INCLUDE NULLS (level FOR column_name IN (
        name_k_type, name_k_stat, code_reject_reason, name_goods_category, channel_type
    ))
    UNION ALL
    SELECT 'pos_cash_bal' AS table_name, column_name, level
    FROM pos_cash_bal UNPIVOT INCLUDE NULLS (level FOR column_name IN (
        name_k_stat
    ))
    UNION ALL
    SELECT 'credit_card_bal' AS table_name, column_name, level
    FROM credit_card_bal UNPIVOT INCLUDE NULLS (level FOR column_name IN (
        name_k_stat
    ))
),
counted AS (
    SELECT table_name, column_name, coalesce(level, 'nan') AS level_name, 1 AS n FROM cells
    UNION ALL
    SELECT DISTINCT table_name, column_name, 'nan', 0 FROM cells
)
SELECT
    table_name,
    column_name,
    level_name,
    (row_number() OVER (PARTITION BY table_name, column_name ORDER BY level_name = 'nan', level_name) - 1)::INT
        AS level_index,
    sum(n)::BIGINT AS row_count
FROM counted
GROUP BY table_name, column_name, level_name
