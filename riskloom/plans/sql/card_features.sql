WITH statements AS (
    SELECT * REPLACE (
        if(isnan(amt_bal), NULL, amt_bal) AS amt_bal,
        if(isnan(amt_cred_limit), NULL, amt_cred_limit) AS amt_cred_limit,
        if(isnan(amt_drawn), NULL, amt_drawn) AS amt_drawn,
        if(isnan(amt_inst_min), NULL, amt_inst_min) AS amt_inst_min,
        if(isnan(amt_pmnt_total), NULL, amt_pmnt_total) AS amt_pmnt_total
    )
    FROM credit_card_bal
    WHERE sk_id_curr IS NOT NULL
)
SELECT
    sk_id_curr,
    min(mos_bal) AS cc_mos_bal_min,
    max(mos_bal) AS cc_mos_bal_max,
    avg(mos_bal) AS cc_mos_bal_mean,
    coalesce(sum(mos_bal), 0)::BIGINT AS cc_mos_bal_sum,
    var_samp(mos_bal) AS cc_mos_bal_var,
    min(cnt_drawings) AS cc_cnt_drawings_min,
    max(cnt_drawings) AS cc_cnt_drawings_max,
    avg(cnt_drawings) AS cc_cnt_drawings_mean,
    coalesce(sum(cnt_drawings), 0)::BIGINT AS cc_cnt_drawings_sum,
    var_samp(cnt_drawings) AS cc_cnt_drawings_var,
    min(sk_dpd) AS cc_sk_dpd_min,
    max(sk_dpd) AS cc_sk_dpd_max,
    avg(sk_dpd) AS cc_sk_dpd_mean,
    coalesce(sum(sk_dpd), 0)::BIGINT AS cc_sk_dpd_sum,
    var_samp(sk_dpd) AS cc_sk_dpd_var,
    min(sk_dpd_def) AS cc_sk_dpd_def_min,
    max(sk_dpd_def) AS cc_sk_dpd_def_max,
    avg(sk_dpd_def) AS cc_sk_dpd_def_mean,
    coalesce(sum(sk_dpd_def), 0)::BIGINT AS cc_sk_dpd_def_sum,
    var_samp(sk_dpd_def) AS cc_sk_dpd_def_var,
    min(amt_bal) AS cc_amt_bal_min,
    max(amt_bal) AS cc_amt_bal_max,
    nullif(avg(amt_bal), 'NaN') AS cc_amt_bal_mean,
    nullif(coalesce(sum(amt_bal), 0), 'NaN') AS cc_amt_bal_sum,
    if(bool_or(isinf(amt_bal)), NULL, var_samp(amt_bal) FILTER (isfinite(amt_bal))) AS cc_amt_bal_var,
    min(amt_cred_limit) AS cc_amt_cred_limit_min,
    max(amt_cred_limit) AS cc_amt_cred_limit_max,
    nullif(avg(amt_cred_limit), 'NaN') AS cc_amt_cred_limit_mean,
    nullif(coalesce(sum(amt_cred_limit), 0), 'NaN') AS cc_amt_cred_limit_sum,
    if(bool_or(isinf(amt_cred_limit)), NULL, var_samp(amt_cred_limit) FILTER (isfinite(amt_cred_limit)))
        AS cc_amt_cred_limit_var,
    min(amt_drawn) AS cc_amt_drawn_min,
    max(amt_drawn) AS cc_amt_drawn_max,
    nullif(avg(amt_drawn), 'NaN') AS cc_amt_drawn_mean,
    nullif(coalesce(sum(amt_drawn), 0), 'NaN') AS cc_amt_drawn_sum,
    if(bool_or(isinf(amt_drawn)), NULL, var_samp(amt_drawn) FILTER (isfinite(amt_drawn))) AS cc_amt_drawn_var,
    min(amt_inst_min) AS cc_amt_inst_min_min,
    max(amt_inst_min) AS cc_amt_inst_min_max,
    nullif(avg(amt_inst_min), 'NaN') AS cc_amt_inst_min_mean,
    nullif(coalesce(sum(amt_inst_min), 0), 'NaN') AS cc_amt_inst_min_sum,
    if(bool_or(isinf(amt_inst_min)), NULL, var_samp(amt_inst_min) FILTER (isfinite(amt_inst_min)))
        AS cc_amt_inst_min_var,
    min(amt_pmnt_total) AS cc_amt_pmnt_total_min,
    max(amt_pmnt_total) AS cc_amt_pmnt_total_max,
    nullif(avg(amt_pmnt_total), 'NaN') AS cc_amt_pmnt_total_mean,
    nullif(coalesce(sum(amt_pmnt_total), 0), 'NaN') AS cc_amt_pmnt_total_sum,
    if(bool_or(isinf(amt_pmnt_total)), NULL, var_samp(amt_pmnt_total) FILTER (isfinite(amt_pmnt_total)))
        AS cc_amt_pmnt_total_var,
    count(*) AS cc_count
FROM statements
GROUP BY sk_id_curr
