WITH cells AS (
    SELECT sk_id_bureau, column_name, coalesce(level, 'nan') AS level
    FROM bureau UNPIVOT INCLUDE NULLS (level FOR column_name IN (cred_active, cred_currency, cred_type))
    UNION ALL
    SELECT sk_id_bureau, 'status', coalesce(status, 'nan') FROM bureau_balance
),
levels AS (
    SELECT column_name, level AS level_name FROM cells
    UNION
    SELECT unnest(['cred_active', 'cred_currency', 'cred_type', 'status']), 'nan'
),
per_credit AS (
    SELECT sk_id_bureau, column_name, level_name, avg((level = level_name)::INT) AS share
    FROM cells JOIN levels USING (column_name)
    GROUP BY ALL
),
wanted AS (SELECT sk_id_curr, sk_id_bureau, unnest((SELECT list(levels) FROM levels), recursive := true) FROM bureau)
SELECT sk_id_curr, column_name, level_name, avg(share) AS level_share
FROM wanted LEFT JOIN per_credit USING (sk_id_bureau, column_name, level_name)
WHERE sk_id_curr IS NOT NULL
GROUP BY ALL
