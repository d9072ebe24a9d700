SELECT
    sk_id_prev,
    sk_id_curr,
    nullif(day_fst_drawing, 365243) AS day_fst_drawing,
    nullif(day_fst_due, 365243) AS day_fst_due,
    nullif(day_lst_due_1st_version, 365243) AS day_lst_due_1st_version,
    nullif(day_lst_due, 365243) AS day_lst_due,
    nullif(day_term, 365243) AS day_term,
    nullif(amt_appl / if(amt_cred = 0, 0, amt_cred), 'NaN') AS app_cred_pct
FROM previous_application
