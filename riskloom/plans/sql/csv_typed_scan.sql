WITH judged AS (
    SELECT
        line_id,
        CASE
            WHEN fields IS NULL OR len(fields) > 11 THEN 'bad_shape'
            WHEN false IN [regexp_full_match(texts[i], '[+-]?[0-9]{1,18}') FOR i IN [1, 6, 7, 8]]
                OR false IN [
                    regexp_full_match(texts[i], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') FOR i IN [9, 10, 11]
                ]
                THEN 'bad_number'
            WHEN texts[1] IS NULL THEN 'no_id'
            ELSE 'ok'
        END AS verdict,
        if(verdict = 'ok', texts, NULL) AS good
    FROM {{split_lines}}
    WHERE line_no > 0
)
SELECT
    line_id,
    verdict,
    good[1]::BIGINT AS sk_id_curr,
    good[2] AS code_gender,
    good[3] AS flag_own_car,
    good[4] AS flag_own_realty,
    good[5] AS organization_type,
    good[6]::BIGINT AS cnt_fam_members,
    good[7]::BIGINT AS day_birth,
    good[8]::BIGINT AS day_employed,
    good[9]::DOUBLE AS amt_income_total,
    good[10]::DOUBLE AS amt_cred,
    good[11]::DOUBLE AS amt_ann
FROM judged
