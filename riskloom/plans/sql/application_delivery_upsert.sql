WITH winners AS (
    SELECT typed.* EXCLUDE (verdict)
    FROM {{csv_typed_scan}} AS typed JOIN application_lines USING (line_id)
    WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY sent_at DESC, line_id DESC) = 1
)
SELECT
    sk_id_curr, code_gender, flag_own_car, flag_own_realty, organization_type, cnt_fam_members, day_birth, day_employed,
    if(isnan(amt_income_total), NULL, amt_income_total) AS amt_income_total,
    if(isnan(amt_cred), NULL, amt_cred) AS amt_cred,
    if(isnan(amt_ann), NULL, amt_ann) AS amt_ann,
    'kept' AS outcome
FROM application_test ANTI JOIN winners USING (sk_id_curr)
UNION ALL BY NAME
SELECT *, if(sk_id_curr IN (SELECT sk_id_curr FROM application_test), 'updated', 'inserted') AS outcome FROM winners
