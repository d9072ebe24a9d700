WITH cells AS (
    SELECT sk_id_curr, column_name, coalesce(level, 'nan') AS level
    FROM previous_application UNPIVOT INCLUDE NULLS (level FOR column_name IN (
        name_k_type, name_k_stat, code_reject_reason, name_goods_category, channel_type
    ))
),
levels AS (SELECT column_name, level AS level_name FROM cells UNION SELECT column_name, 'nan' FROM cells)
SELECT sk_id_curr, column_name, level_name, avg((level = level_name)::INT) AS level_share
FROM cells JOIN levels USING (column_name)
WHERE sk_id_curr IS NOT NULL
GROUP BY ALL
