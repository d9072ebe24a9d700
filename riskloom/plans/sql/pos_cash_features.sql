SELECT
    sk_id_curr,
    max(mos_bal) AS pos_mos_bal_max,
    avg(mos_bal) AS pos_mos_bal_mean,
    count(*) AS pos_mos_bal_size,
    max(sk_dpd) AS pos_sk_dpd_max,
    avg(sk_dpd) AS pos_sk_dpd_mean,
    max(sk_dpd_def) AS pos_sk_dpd_def_max,
    avg(sk_dpd_def) AS pos_sk_dpd_def_mean,
    count(*) AS pos_count,
    avg((coalesce(name_k_stat, 'nan') = 'Active')::INT) AS pos_name_k_stat_active_mean,
    avg((coalesce(name_k_stat, 'nan') = 'nan')::INT) AS pos_name_k_stat_nan_mean
FROM pos_cash_bal
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
