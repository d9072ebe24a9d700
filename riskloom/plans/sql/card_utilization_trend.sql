WITH kept AS (
    FROM credit_card_bal
    WHERE sk_id_curr IS NOT NULL AND mos_bal IS NOT NULL
        AND isfinite(amt_bal) AND isfinite(amt_cred_limit) AND amt_cred_limit > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sk_id_curr, sk_id_prev, mos_bal ORDER BY amt_bal DESC, amt_cred_limit DESC
    )
),
months AS (SELECT sk_id_curr, mos_bal, sum(amt_bal) / sum(amt_cred_limit) AS used FROM kept GROUP BY ALL)
SELECT
    sk_id_curr,
    count(*) AS month_count,
    avg(used) AS util_mean,
    max(used) AS util_max,
    arg_max(used, mos_bal) AS util_latest,
    if(count(*) < 2, NULL, if(abs(regr_slope(used, mos_bal)) <= 1e-9, 0, regr_slope(used, mos_bal)))
        AS util_slope
FROM months
GROUP BY sk_id_curr
