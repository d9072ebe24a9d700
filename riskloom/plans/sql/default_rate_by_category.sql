WITH levels AS (
    SELECT
        column_name,
        coalesce(level, 'nan') AS level_name,
        count(*) AS row_count,
        sum(target)::BIGINT AS default_count,
        avg(target) AS default_rate
    FROM application_train UNPIVOT INCLUDE NULLS (level FOR column_name IN (
        code_gender, flag_own_car, flag_own_realty,
        name_k_type, name_income_type, name_education_type, name_family_stat, occupation_type, organization_type
    ))
    WHERE target IN (0, 1)
    GROUP BY ALL
),
weighed AS (
    SELECT
        *,
        (row_count - default_count) / sum(row_count - default_count) OVER (PARTITION BY column_name) AS good,
        default_count / sum(default_count) OVER (PARTITION BY column_name) AS bad,
        CASE WHEN default_count BETWEEN 1 AND row_count - 1 THEN ln(good / bad) END AS woe
    FROM levels
)
SELECT * EXCLUDE (good, bad), coalesce(sum((good - bad) * woe) OVER (PARTITION BY column_name), 0) AS information_value
FROM weighed
