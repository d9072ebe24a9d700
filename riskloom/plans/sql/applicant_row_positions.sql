SELECT
    origin,
    sk_id_curr,
    target,
    target IS NOT NULL AS labelled,
    row_number() OVER (PARTITION BY origin ORDER BY sk_id_curr) - 1 AS row_index,
    row_number() OVER (ORDER BY origin DESC, sk_id_curr) - 1 AS stacked_index,
    row_number() OVER (PARTITION BY target IS NULL ORDER BY origin DESC, sk_id_curr) - 1 AS split_index
FROM {{applicants}}
