WITH measured AS (
    SELECT
        sk_id_curr,
        count(DISTINCT num_inst_version) AS ins_num_inst_version_nunique,
        max(dpd) AS ins_dpd_max,
        avg(dpd) AS ins_dpd_mean,
        coalesce(sum(dpd), 0)::BIGINT AS ins_dpd_sum,
        max(dbd) AS ins_dbd_max,
        avg(dbd) AS ins_dbd_mean,
        coalesce(sum(dbd), 0)::BIGINT AS ins_dbd_sum,
        max(pmnt_pct) AS ins_pmnt_pct_max,
        nullif(avg(pmnt_pct), 'NaN') AS ins_pmnt_pct_mean,
        nullif(coalesce(sum(pmnt_pct), 0), 'NaN') AS ins_pmnt_pct_sum,
        if(bool_or(isinf(pmnt_pct)), NULL, var_samp(pmnt_pct) FILTER (isfinite(pmnt_pct))) AS ins_pmnt_pct_var,
        max(pmnt_diff) AS ins_pmnt_diff_max,
        nullif(avg(pmnt_diff), 'NaN') AS ins_pmnt_diff_mean,
        nullif(coalesce(sum(pmnt_diff), 0), 'NaN') AS ins_pmnt_diff_sum,
        if(bool_or(isinf(pmnt_diff)), NULL, var_samp(pmnt_diff) FILTER (isfinite(pmnt_diff))) AS ins_pmnt_diff_var,
        max(amt_inst) AS ins_amt_inst_max,
        nullif(avg(amt_inst), 'NaN') AS ins_amt_inst_mean,
        nullif(coalesce(sum(amt_inst), 0), 'NaN') AS ins_amt_inst_sum,
        min(amt_pmnt) AS ins_amt_pmnt_min,
        max(amt_pmnt) AS ins_amt_pmnt_max,
        nullif(avg(amt_pmnt), 'NaN') AS ins_amt_pmnt_mean,
        nullif(coalesce(sum(amt_pmnt), 0), 'NaN') AS ins_amt_pmnt_sum,
        max(day_entry_pmnt) AS ins_day_entry_pmnt_max,
        avg(day_entry_pmnt) AS ins_day_entry_pmnt_mean,
        coalesce(sum(day_entry_pmnt), 0)::BIGINT AS ins_day_entry_pmnt_sum,
        count(*) AS ins_count
    FROM {{measured_payments}}
    WHERE sk_id_curr IS NOT NULL
    GROUP BY sk_id_curr
)
SELECT * REPLACE (
    if(abs(ins_pmnt_pct_mean) <= 1e-6, 0, ins_pmnt_pct_mean) AS ins_pmnt_pct_mean,
    if(abs(ins_pmnt_pct_sum) <= 1e-6, 0, ins_pmnt_pct_sum) AS ins_pmnt_pct_sum,
    if(abs(ins_pmnt_diff_mean) <= 1e-6, 0, ins_pmnt_diff_mean) AS ins_pmnt_diff_mean,
    if(abs(ins_pmnt_diff_sum) <= 1e-6, 0, ins_pmnt_diff_sum) AS ins_pmnt_diff_sum,
    if(abs(ins_amt_inst_mean) <= 1e-6, 0, ins_amt_inst_mean) AS ins_amt_inst_mean,
    if(abs(ins_amt_inst_sum) <= 1e-6, 0, ins_amt_inst_sum) AS ins_amt_inst_sum,
    if(abs(ins_amt_pmnt_mean) <= 1e-6, 0, ins_amt_pmnt_mean) AS ins_amt_pmnt_mean,
    if(abs(ins_amt_pmnt_sum) <= 1e-6, 0, ins_amt_pmnt_sum) AS ins_amt_pmnt_sum
)
FROM measured
