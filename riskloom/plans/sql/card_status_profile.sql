WITH cells AS (SELECT sk_id_curr, coalesce(name_k_stat, 'nan') AS level FROM credit_card_bal),
levels AS (SELECT level FROM cells UNION SELECT 'nan'),
indicators AS (
    SELECT sk_id_curr, level_name, (level = level_name)::INT AS hit
    FROM (SELECT *, unnest((SELECT list(level) FROM levels)) AS level_name FROM cells)
    WHERE sk_id_curr IS NOT NULL
)
SELECT
    sk_id_curr,
    level_name,
    min(hit) AS level_min,
    max(hit) AS level_max,
    avg(hit) AS level_mean,
    sum(hit)::BIGINT AS level_sum,
    var_samp(hit) AS level_var
FROM indicators
GROUP BY ALL
