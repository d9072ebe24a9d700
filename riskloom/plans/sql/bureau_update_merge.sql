WITH winners AS (
    FROM bureau_updates
    QUALIFY row_number() OVER (PARTITION BY sk_id_bureau ORDER BY reported_at DESC, update_id DESC) = 1
),
merged AS (
    FROM bureau ANTI JOIN winners USING (sk_id_bureau)
    UNION ALL BY NAME
    SELECT * EXCLUDE (reported_at, withdrawn) FROM winners WHERE NOT withdrawn
)
SELECT * REPLACE (
    if(isnan(amt_cred_max_overdue), NULL, amt_cred_max_overdue) AS amt_cred_max_overdue,
    if(isnan(amt_cred_sum), NULL, amt_cred_sum) AS amt_cred_sum,
    if(isnan(amt_cred_sum_debt), NULL, amt_cred_sum_debt) AS amt_cred_sum_debt,
    if(isnan(amt_cred_sum_overdue), NULL, amt_cred_sum_overdue) AS amt_cred_sum_overdue,
    if(isnan(amt_cred_sum_limit), NULL, amt_cred_sum_limit) AS amt_cred_sum_limit,
    if(isnan(amt_ann), NULL, amt_ann) AS amt_ann
)
FROM merged
