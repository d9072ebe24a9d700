SELECT
    feature,
    target IS NOT NULL AS labelled,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (isinf(value)) AS infinite_count,
    count(*) FILTER (isfinite(value)) AS finite_count,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS mean_value,
    stddev_samp(value) FILTER (isfinite(value)) AS stddev_value
FROM {{feature_values}}
GROUP BY ALL
