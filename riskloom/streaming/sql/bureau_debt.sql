SELECT
    sk_id_curr,
    count(*) AS credit_count,
    count(*) FILTER (cred_active = 'Active') AS active_count,
    coalesce(sum(amt_cred_sum_debt) FILTER (cred_active = 'Active' AND isfinite(amt_cred_sum_debt)), 0) AS active_debt,
    max(day_cred_overdue) AS overdue_days_max
FROM {{bureau_update_merge}}
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
