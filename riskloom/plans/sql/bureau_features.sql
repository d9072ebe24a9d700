WITH credits AS (
    SELECT
        * REPLACE (
            if(isnan(amt_cred_max_overdue), NULL, amt_cred_max_overdue) AS amt_cred_max_overdue,
            if(isnan(amt_cred_sum), NULL, amt_cred_sum) AS amt_cred_sum,
            if(isnan(amt_cred_sum_debt), NULL, amt_cred_sum_debt) AS amt_cred_sum_debt,
            if(isnan(amt_cred_sum_overdue), NULL, amt_cred_sum_overdue) AS amt_cred_sum_overdue,
            if(isnan(amt_cred_sum_limit), NULL, amt_cred_sum_limit) AS amt_cred_sum_limit,
            if(isnan(amt_ann), NULL, amt_ann) AS amt_ann
        ),
        unnest(['buro', CASE cred_active WHEN 'Active' THEN 'act' WHEN 'Closed' THEN 'cls' END]) AS segment
    FROM bureau LEFT JOIN {{bureau_balance_features}} USING (sk_id_bureau)
),
measured AS (
    SELECT
        sk_id_curr,
        segment,
        min(day_cred) AS day_cred_min,
        max(day_cred) AS day_cred_max,
        avg(day_cred) AS day_cred_mean,
        var_samp(day_cred) AS day_cred_var,
        max(day_cred_overdue) AS day_cred_overdue_max,
        avg(day_cred_overdue) AS day_cred_overdue_mean,
        min(day_cred_enddate) AS day_cred_enddate_min,
        max(day_cred_enddate) AS day_cred_enddate_max,
        avg(day_cred_enddate) AS day_cred_enddate_mean,
        nullif(avg(amt_cred_max_overdue), 'NaN') AS amt_cred_max_overdue_mean,
        coalesce(sum(cnt_cred_prolong), 0)::BIGINT AS cnt_cred_prolong_sum,
        max(amt_cred_sum) AS amt_cred_sum_max,
        nullif(avg(amt_cred_sum), 'NaN') AS amt_cred_sum_mean,
        nullif(coalesce(sum(amt_cred_sum), 0), 'NaN') AS amt_cred_sum_sum,
        max(amt_cred_sum_debt) AS amt_cred_sum_debt_max,
        nullif(avg(amt_cred_sum_debt), 'NaN') AS amt_cred_sum_debt_mean,
        nullif(coalesce(sum(amt_cred_sum_debt), 0), 'NaN') AS amt_cred_sum_debt_sum,
        nullif(avg(amt_cred_sum_overdue), 'NaN') AS amt_cred_sum_overdue_mean,
        nullif(avg(amt_cred_sum_limit), 'NaN') AS amt_cred_sum_limit_mean,
        nullif(coalesce(sum(amt_cred_sum_limit), 0), 'NaN') AS amt_cred_sum_limit_sum,
        min(day_cred_update) AS day_cred_update_min,
        max(day_cred_update) AS day_cred_update_max,
        avg(day_cred_update) AS day_cred_update_mean,
        max(amt_ann) AS amt_ann_max,
        nullif(avg(amt_ann), 'NaN') AS amt_ann_mean,
        min(mos_bal_min) AS mos_bal_min_min,
        max(mos_bal_max) AS mos_bal_max_max,
        avg(mos_bal_size) AS mos_bal_size_mean,
        coalesce(sum(mos_bal_size), 0)::BIGINT AS mos_bal_size_sum
    FROM credits
    GROUP BY sk_id_curr, segment
)
FROM (SELECT DISTINCT sk_id_curr, unnest(['buro', 'act', 'cls']) AS segment FROM bureau WHERE sk_id_curr IS NOT NULL)
LEFT JOIN measured USING (sk_id_curr, segment)
