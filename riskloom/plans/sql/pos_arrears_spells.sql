WITH months AS (
    SELECT sk_id_prev, mos_bal, max(sk_dpd) AS dpd
    FROM pos_cash_bal
    WHERE mos_bal IS NOT NULL AND sk_dpd IS NOT NULL
    GROUP BY ALL
),
spells AS (
    SELECT sk_id_prev, min(mos_bal) AS first_month, max(mos_bal) AS last_month, count(*) AS length, max(dpd) AS dpd_max
    FROM (
        SELECT *, mos_bal - row_number() OVER (PARTITION BY sk_id_prev ORDER BY mos_bal) AS run
        FROM months
        WHERE dpd > 0
    )
    GROUP BY sk_id_prev, run
)
SELECT
    sk_id_prev,
    (row_number() OVER (PARTITION BY sk_id_prev ORDER BY first_month))::INT AS spell_no,
    first_month,
    last_month,
    length AS month_count,
    dpd_max,
    EXISTS (FROM months WHERE sk_id_prev = spells.sk_id_prev AND mos_bal = last_month + 1 AND dpd <= 0) AS cured
FROM spells
