WITH points AS (
    SELECT ext_score_2 AS threshold, count(*) FILTER (target = 1) AS bad, count(*) FILTER (target = 0) AS good
    FROM application_train
    WHERE target IN (0, 1) AND isfinite(ext_score_2)
    GROUP BY threshold
)
SELECT
    row_number() OVER downwards AS point_no,
    threshold,
    (sum(bad) OVER downwards)::BIGINT AS true_positives,
    (sum(good) OVER downwards)::BIGINT AS false_positives,
    true_positives / nullif(sum(bad) OVER (), 0) AS tpr,
    false_positives / nullif(sum(good) OVER (), 0) AS fpr
FROM points
WINDOW downwards AS (ORDER BY threshold DESC)
