WITH flagged AS (
    SELECT
        EXISTS (FROM bureau WHERE sk_id_curr = a.sk_id_curr) AS has_bureau,
        EXISTS (FROM bureau SEMI JOIN bureau_balance USING (sk_id_bureau) WHERE sk_id_curr = a.sk_id_curr)
            AS has_balance,
        EXISTS (FROM previous_application WHERE sk_id_curr = a.sk_id_curr) AS has_previous,
        EXISTS (FROM pos_cash_bal WHERE sk_id_curr = a.sk_id_curr) AS has_pos,
        EXISTS (FROM installments_payments WHERE sk_id_curr = a.sk_id_curr) AS has_installments,
        EXISTS (FROM credit_card_bal WHERE sk_id_curr = a.sk_id_curr) AS has_card,
        target
    FROM {{applicants}} AS a
)
SELECT
    * EXCLUDE (target),
    count(*) AS applicant_count,
    count(target) AS labelled_count,
    count(*) FILTER (target = 1) AS default_count,
    avg((target = 1)::INT) AS default_rate
FROM flagged
GROUP BY ALL
