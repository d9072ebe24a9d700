-- One row per application and one-hot encoded column; place is the column's position among those.
SELECT
    origin,
    sk_id_curr,
    unnest(range(6)) AS place,
    unnest([name_k_type, name_income_type, name_education_type, name_family_stat, occupation_type, organization_type])
        AS level
FROM {{applicants}}
