-- The AUC by the rank-sum formula.
WITH scores AS (
    SELECT column_name, coalesce(level, 'nan') AS level_name, target, ext_score_3 AS score
    FROM application_train
    UNPIVOT INCLUDE NULLS (level FOR column_name IN (code_gender, name_k_type, name_income_type, organization_type))
    WHERE target IN (0, 1) AND isfinite(ext_score_3)
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY column_name, level_name ORDER BY score)
        + (count(*) OVER (PARTITION BY column_name, level_name, score) - 1) / 2 AS mid_rank
    FROM scores
)
SELECT
    column_name,
    level_name,
    count(score) AS row_count,
    count(score) FILTER (target = 1) AS default_count,
    avg(score) AS mean_score,
    (sum(mid_rank) FILTER (target = 1 AND score IS NOT NULL) - default_count * (default_count + 1) / 2)
        / nullif(default_count * (row_count - default_count), 0) AS auc
FROM ranked
GROUP BY column_name, level_name
