WITH loans AS (
    SELECT sk_id_curr, sk_id_prev, avg((dpd > 0)::INT) AS late_share, max(dpd) AS worst_dpd, max(day_inst) AS last_due
    FROM {{measured_payments}}
    WHERE sk_id_curr IS NOT NULL
    GROUP BY ALL
)
SELECT
    sk_id_curr,
    count(*) AS loan_count,
    count(*) FILTER (late_share > 0) AS late_loan_count,
    avg(late_share) AS late_share_mean,
    max(late_share) AS late_share_max,
    avg(worst_dpd) AS worst_dpd_mean,
    first(sk_id_prev ORDER BY last_due DESC NULLS LAST, sk_id_prev DESC) AS latest_loan,
    first(late_share ORDER BY last_due DESC NULLS LAST, sk_id_prev DESC) AS latest_late_share
FROM loans
GROUP BY sk_id_curr
