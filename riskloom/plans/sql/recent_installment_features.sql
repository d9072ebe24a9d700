WITH measured AS (
    SELECT
        sk_id_curr,
        window_days,
        count(*) AS row_count,
        count(*) FILTER (dpd > 0) AS late_count,
        max(dpd) AS dpd_max,
        avg(dpd) AS dpd_mean,
        nullif(coalesce(sum(amt_pmnt), 0), 'NaN') AS amt_pmnt_sum,
        nullif(coalesce(sum(pmnt_diff), 0), 'NaN') AS pmnt_diff_sum
    FROM (SELECT *, unnest([90, 365, 730]) AS window_days FROM {{measured_payments}})
    WHERE sk_id_curr IS NOT NULL AND day_inst BETWEEN -window_days AND 0
    GROUP BY ALL
)
SELECT * REPLACE (
    if(abs(amt_pmnt_sum) <= 1e-6, 0, amt_pmnt_sum) AS amt_pmnt_sum,
    if(abs(pmnt_diff_sum) <= 1e-6, 0, pmnt_diff_sum) AS pmnt_diff_sum
)
FROM measured
