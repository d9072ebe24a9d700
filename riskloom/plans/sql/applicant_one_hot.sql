WITH cells AS (SELECT * REPLACE (coalesce(level, 'nan') AS level) FROM {{applicant_categories}}),
levels AS (SELECT place, level FROM cells UNION SELECT place, 'nan' FROM cells)
SELECT
    origin,
    sk_id_curr,
    list((cells.level = levels.level)::INT ORDER BY place, levels.level = 'nan', levels.level) AS indicators
FROM cells JOIN levels USING (place)
GROUP BY origin, sk_id_curr
