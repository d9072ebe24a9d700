WITH numbered AS (
    SELECT
        * REPLACE (
            nullif(day_employed, 365243) AS day_employed,
            if(isnan(amt_income_total), NULL, amt_income_total) AS amt_income_total,
            if(isnan(amt_cred), NULL, amt_cred) AS amt_cred,
            if(isnan(amt_ann), NULL, amt_ann) AS amt_ann,
            if(isnan(amt_goods_price), NULL, amt_goods_price) AS amt_goods_price,
            if(isnan(amt_collateral), NULL, amt_collateral) AS amt_collateral,
            if(isnan(ext_score_1), NULL, ext_score_1) AS ext_score_1,
            if(isnan(ext_score_2), NULL, ext_score_2) AS ext_score_2,
            if(isnan(ext_score_3), NULL, ext_score_3) AS ext_score_3
        ),
        row_number() OVER (ORDER BY origin DESC, sk_id_curr) AS place
    FROM {{applicants}}
),
first_seen AS (
    SELECT
        *,
        if(code_gender IS NULL, NULL, min(place) OVER (PARTITION BY code_gender)) AS code_gender_since,
        if(flag_own_car IS NULL, NULL, min(place) OVER (PARTITION BY flag_own_car)) AS flag_own_car_since,
        if(flag_own_realty IS NULL, NULL, min(place) OVER (PARTITION BY flag_own_realty)) AS flag_own_realty_since
    FROM numbered
)
SELECT
    origin,
    sk_id_curr,
    target,
    if(code_gender IS NULL, -1, dense_rank() OVER (ORDER BY code_gender_since) - 1)::INT AS code_gender,
    if(flag_own_car IS NULL, -1, dense_rank() OVER (ORDER BY flag_own_car_since) - 1)::INT AS flag_own_car,
    if(flag_own_realty IS NULL, -1, dense_rank() OVER (ORDER BY flag_own_realty_since) - 1)::INT AS flag_own_realty,
    cnt_children, cnt_fam_members, day_birth, day_employed, own_car_age, region_rating, flag_id_checked,
    amt_income_total, amt_cred, amt_ann, amt_goods_price, amt_collateral, ext_score_1, ext_score_2, ext_score_3,
    nullif(day_employed / day_birth, 'NaN') AS day_employed_pct,
    nullif(amt_income_total / if(amt_cred = 0, 0, amt_cred), 'NaN') AS income_cred_pct,
    nullif(amt_income_total / cnt_fam_members, 'NaN') AS income_per_person,
    nullif(amt_ann / if(amt_income_total = 0, 0, amt_income_total), 'NaN') AS annuity_income_pct,
    (coalesce(name_k_type, 'nan') = 'nan')::INT AS name_k_type_nan,
    (coalesce(name_income_type, 'nan') = 'nan')::INT AS name_income_type_nan,
    (coalesce(name_education_type, 'nan') = 'nan')::INT AS name_education_type_nan,
    (coalesce(name_family_stat, 'nan') = 'nan')::INT AS name_family_stat_nan,
    (coalesce(occupation_type, 'nan') = 'nan')::INT AS occupation_type_nan,
    (coalesce(organization_type, 'nan') = 'nan')::INT AS organization_type_nan
FROM first_seen
