WITH cells AS (FROM {{feature_values}} WHERE isfinite(value))
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS row_count, corr(a.value, b.value) AS correlation
FROM cells AS a JOIN cells AS b USING (origin, sk_id_curr)
WHERE a.feature < b.feature
GROUP BY a.feature, b.feature
HAVING row_count >= 30 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value) AND abs(correlation) >= 0.95
