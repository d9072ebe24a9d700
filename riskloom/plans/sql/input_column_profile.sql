WITH cells AS (
    SELECT 'application_train' AS table_name, * FROM (SELECT COLUMNS(* EXCLUDE (
        sk_id_curr, name_k_type, code_gender, flag_own_car, flag_own_realty, name_income_type, name_education_type,
        name_family_stat, occupation_type, organization_type
    ))::DOUBLE FROM application_train) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'application_test' AS table_name, * FROM (SELECT COLUMNS(* EXCLUDE (
        sk_id_curr, name_k_type, code_gender, flag_own_car, flag_own_realty, name_income_type, name_education_type,
        name_family_stat, occupation_type, organization_type
    ))::DOUBLE FROM application_test) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bureau' AS table_name, * FROM (SELECT COLUMNS(* EXCLUDE (
        sk_id_bureau, sk_id_curr, cred_active, cred_currency, cred_type
    ))::DOUBLE FROM bureau) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bureau_balance' AS table_name, * FROM (SELECT COLUMNS(* EXCLUDE (
        sk_id_bureau, status
    ))::DOUBLE FROM bureau_balance) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'previous_application' AS table_name, * FROM (SELECT COLUMNS(* EXCLUDE (
        sk_id_prev, sk_id_curr, name_k_type, name_k_stat, code_reject_reason, name_goods_category, channel_type
    ))::DOUBLE FROM previous_application) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pos_cash_bal' AS table_name, * FROM (SELECT COLUMNS(* EXCLUDE (
        sk_id_curr, sk_id_prev, name_k_stat
    ))::DOUBLE FROM pos_cash_bal) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'installments_payments' AS table_name, * FROM (SELECT COLUMNS(* EXCLUDE (
        sk_id_curr, sk_id_prev
    ))::DOUBLE FROM installments_payments) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'credit_card_bal' AS table_name, * FROM (SELECT COLUMNS(* EXCLUDE (
        sk_id_curr, sk_id_prev, name_k_stat
    ))::DOUBLE FROM credit_card_bal) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (value IS NULL OR isnan(value)) AS missing_count,
    count(*) FILTER (value = 365243) AS sentinel_count,
    count(*) FILTER (value = 0) AS zero_count,
    count(DISTINCT if(isnan(value), NULL, value)) AS distinct_count,
    min(value) FILTER (isfinite(value) AND value <> 365243) AS min_value,
    max(value) FILTER (isfinite(value) AND value <> 365243) AS max_value,
    avg(value) FILTER (isfinite(value) AND value <> 365243) AS mean_value
FROM cells
GROUP BY ALL
