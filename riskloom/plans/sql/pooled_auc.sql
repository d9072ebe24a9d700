-- The AUC by the rank-sum formula. Null scores rank last and are not counted.
WITH scores AS (
    SELECT score_name, target, if(target IN (0, 1), if(isnan(value), NULL, value), NULL) AS score
    FROM application_train UNPIVOT INCLUDE NULLS (value FOR score_name IN (ext_score_1, ext_score_2, ext_score_3))
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY score_name ORDER BY score)
        + (count(*) OVER (PARTITION BY score_name, score) - 1) / 2 AS mid_rank
    FROM scores
)
SELECT
    score_name,
    count(score) AS row_count,
    count(score) FILTER (target = 1) AS default_count,
    (sum(mid_rank) FILTER (target = 1 AND score IS NOT NULL) - default_count * (default_count + 1) / 2)
        / nullif(default_count * (row_count - default_count), 0) AS auc
FROM ranked
GROUP BY score_name
