WITH bad_months AS (
    SELECT sk_id_prev, mos_bal, max(sk_dpd) AS dpd
    FROM pos_cash_bal
    WHERE mos_bal IS NOT NULL
    GROUP BY ALL
    HAVING dpd > 30
),
listed AS (
    SELECT
        sk_id_prev,
        count(*) AS bad_month_count,
        min(mos_bal) AS first_bad_month,
        list(mos_bal ORDER BY mos_bal)[2] AS alert_month,
        max(mos_bal) AS last_bad_month,
        max(dpd) AS dpd_max
    FROM bad_months
    GROUP BY sk_id_prev
    HAVING count(*) >= 2
),
terms AS (
    SELECT DISTINCT sk_id_prev, name_k_type, if(isnan(amt_cred), NULL, amt_cred) AS amt_cred FROM previous_application
)
FROM listed LEFT JOIN terms USING (sk_id_prev)
