WITH cards AS (
    SELECT sk_id_curr, sk_id_prev, max(amt_bal) AS debt
    FROM credit_card_bal
    WHERE mos_bal = -1 AND isfinite(amt_bal)
    GROUP BY ALL
),
loans AS (
    SELECT statement.sk_id_curr, sk_id_prev, max(cnt_inst_future) * any_value(amt_ann) AS debt
    FROM pos_cash_bal AS statement JOIN previous_application USING (sk_id_prev)
    WHERE mos_bal = -1 AND isfinite(amt_ann)
    GROUP BY ALL
),
credits AS (
    SELECT sk_id_curr, amt_cred_sum_debt AS debt FROM bureau WHERE cred_active = 'Active' AND isfinite(debt)
),
debts AS (
    SELECT
        origin,
        sk_id_curr,
        (SELECT coalesce(sum(debt), 0) FROM credits WHERE sk_id_curr = a.sk_id_curr) AS bureau_debt,
        (SELECT coalesce(sum(debt), 0) FROM cards WHERE sk_id_curr = a.sk_id_curr) AS card_debt,
        (SELECT coalesce(sum(debt), 0) FROM loans WHERE sk_id_curr = a.sk_id_curr) AS loan_debt,
        CASE WHEN amt_income_total = 0 THEN 0 WHEN isfinite(amt_income_total) THEN amt_income_total END AS income
    FROM {{applicants}} AS a
)
SELECT
    * EXCLUDE (income),
    bureau_debt + card_debt + loan_debt AS total_debt,
    nullif(total_debt / income, 'NaN') AS debt_to_income
FROM debts
