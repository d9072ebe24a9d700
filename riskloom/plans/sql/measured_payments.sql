-- Payments with the share paid, the shortfall, and the days late and early.
SELECT
    * REPLACE (if(isnan(amt_inst), NULL, amt_inst) AS amt_inst, if(isnan(amt_pmnt), NULL, amt_pmnt) AS amt_pmnt),
    nullif(amt_pmnt / if(amt_inst = 0, 0, amt_inst), 'NaN') AS pmnt_pct,
    if(isnan(amt_inst - amt_pmnt), NULL, amt_inst - amt_pmnt) AS pmnt_diff,
    if(day_entry_pmnt > day_inst, day_entry_pmnt - day_inst, 0) AS dpd,
    if(day_entry_pmnt < day_inst, day_inst - day_entry_pmnt, 0) AS dbd
FROM installments_payments
