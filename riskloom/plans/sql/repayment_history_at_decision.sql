SELECT
    decision.sk_id_prev,
    decision.sk_id_curr,
    day_decision,
    count(dpd) AS prior_count,
    count(*) FILTER (dpd > 0) AS prior_late_count,
    max(dpd) AS prior_dpd_max,
    day_decision - max(day_entry_pmnt) AS days_since_payment
FROM (SELECT DISTINCT sk_id_prev, sk_id_curr, day_decision FROM previous_application) AS decision
LEFT JOIN {{measured_payments}} AS payment ON payment.sk_id_curr = decision.sk_id_curr AND day_entry_pmnt < day_decision
GROUP BY decision.sk_id_prev, decision.sk_id_curr, day_decision
