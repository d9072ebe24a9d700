-- The AUC by the rank-sum formula. Null scores rank last and are not counted.
WITH scores AS (
    SELECT feature, target, if(target IN (0, 1), round(value, 9), NULL) AS score FROM {{feature_values}}
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY score)
        + (count(*) OVER (PARTITION BY feature, score) - 1) / 2 AS mid_rank
    FROM scores
)
SELECT
    feature,
    count(score) AS row_count,
    count(score) FILTER (target = 1) AS default_count,
    (sum(mid_rank) FILTER (target = 1 AND score IS NOT NULL) - default_count * (default_count + 1) / 2)
        / nullif(default_count * (row_count - default_count), 0) AS auc
FROM ranked
GROUP BY feature
