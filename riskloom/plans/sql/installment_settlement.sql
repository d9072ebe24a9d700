WITH once AS (
    SELECT DISTINCT * REPLACE (
        if(isfinite(amt_inst), amt_inst, NULL) AS amt_inst, if(isfinite(amt_pmnt), amt_pmnt, NULL) AS amt_pmnt
    )
    FROM installments_payments
),
due AS (SELECT sk_id_prev, num_inst_number, max(amt_inst) AS amt_due, min(day_inst) AS due_day FROM once GROUP BY ALL),
payments AS (
    SELECT *, sum(amt_pmnt) OVER (PARTITION BY sk_id_prev, num_inst_number ORDER BY day_entry_pmnt) AS by_evening
    FROM once
    WHERE amt_pmnt IS NOT NULL AND day_entry_pmnt IS NOT NULL
)
SELECT
    sk_id_prev,
    num_inst_number,
    amt_due,
    due_day,
    count(amt_pmnt) AS payment_count,
    coalesce(sum(amt_pmnt), 0) AS amt_paid,
    min(day_entry_pmnt) FILTER (by_evening >= amt_due - 0.005) AS settled_day,
    if(settled_day < due_day, 0, settled_day - due_day) AS days_late
FROM due LEFT JOIN payments USING (sk_id_prev, num_inst_number)
GROUP BY sk_id_prev, num_inst_number, amt_due, due_day
