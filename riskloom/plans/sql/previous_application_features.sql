WITH applications AS (
    SELECT
        * REPLACE (
            if(isnan(amt_ann), NULL, amt_ann) AS amt_ann,
            if(isnan(amt_appl), NULL, amt_appl) AS amt_appl,
            if(isnan(amt_cred), NULL, amt_cred) AS amt_cred,
            if(isnan(amt_down_pmnt), NULL, amt_down_pmnt) AS amt_down_pmnt,
            if(isnan(amt_goods_price), NULL, amt_goods_price) AS amt_goods_price,
            if(isnan(rate_down_pmnt), NULL, rate_down_pmnt) AS rate_down_pmnt
        ),
        nullif(amt_appl / if(amt_cred = 0, 0, amt_cred), 'NaN') AS app_cred_pct,
        unnest(['prev', CASE name_k_stat WHEN 'Approved' THEN 'apr' WHEN 'Refused' THEN 'ref' END]) AS segment
    FROM previous_application
    WHERE sk_id_curr IS NOT NULL
),
measured AS (
    SELECT
        sk_id_curr,
        segment,
        min(amt_ann) AS amt_ann_min,
        max(amt_ann) AS amt_ann_max,
        nullif(avg(amt_ann), 'NaN') AS amt_ann_mean,
        min(amt_appl) AS amt_appl_min,
        max(amt_appl) AS amt_appl_max,
        nullif(avg(amt_appl), 'NaN') AS amt_appl_mean,
        min(amt_cred) AS amt_cred_min,
        max(amt_cred) AS amt_cred_max,
        nullif(avg(amt_cred), 'NaN') AS amt_cred_mean,
        min(app_cred_pct) AS app_cred_pct_min,
        max(app_cred_pct) AS app_cred_pct_max,
        nullif(avg(app_cred_pct), 'NaN') AS app_cred_pct_mean,
        if(bool_or(isinf(app_cred_pct)), NULL, var_samp(app_cred_pct) FILTER (isfinite(app_cred_pct)))
            AS app_cred_pct_var,
        min(amt_down_pmnt) AS amt_down_pmnt_min,
        max(amt_down_pmnt) AS amt_down_pmnt_max,
        nullif(avg(amt_down_pmnt), 'NaN') AS amt_down_pmnt_mean,
        min(amt_goods_price) AS amt_goods_price_min,
        max(amt_goods_price) AS amt_goods_price_max,
        nullif(avg(amt_goods_price), 'NaN') AS amt_goods_price_mean,
        min(hr_appr_process_start) AS hr_appr_process_start_min,
        max(hr_appr_process_start) AS hr_appr_process_start_max,
        avg(hr_appr_process_start) AS hr_appr_process_start_mean,
        min(rate_down_pmnt) AS rate_down_pmnt_min,
        max(rate_down_pmnt) AS rate_down_pmnt_max,
        nullif(avg(rate_down_pmnt), 'NaN') AS rate_down_pmnt_mean,
        min(day_decision) AS day_decision_min,
        max(day_decision) AS day_decision_max,
        avg(day_decision) AS day_decision_mean,
        avg(cnt_pmnt) AS cnt_pmnt_mean,
        coalesce(sum(cnt_pmnt), 0)::BIGINT AS cnt_pmnt_sum
    FROM applications
    GROUP BY sk_id_curr, segment
)
FROM (SELECT DISTINCT sk_id_curr, unnest(['prev', 'apr', 'ref']) AS segment FROM applications)
LEFT JOIN measured USING (sk_id_curr, segment)
