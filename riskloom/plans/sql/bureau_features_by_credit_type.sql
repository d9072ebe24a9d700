WITH types AS (
    SELECT
        sk_id_curr,
        coalesce(cred_type, 'nan') AS cred_type,
        count(*) AS credit_count,
        count(*) FILTER (cred_active = 'Active') AS active_count,
        max(day_cred) AS day_cred_max,
        coalesce(sum(amt_cred_sum) FILTER (isfinite(amt_cred_sum)), 0) AS amt_cred_sum_sum,
        coalesce(sum(amt_cred_sum_debt) FILTER (isfinite(amt_cred_sum_debt)), 0) AS amt_cred_sum_debt_sum
    FROM bureau
    WHERE sk_id_curr IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    nullif(amt_cred_sum_debt_sum / amt_cred_sum_sum, 'NaN') AS debt_ratio,
    nullif(amt_cred_sum_sum / sum(amt_cred_sum_sum) OVER (PARTITION BY sk_id_curr), 'NaN') AS type_share
FROM types
