WITH banded AS (
    SELECT
        *,
        10 * (row_number() OVER (PARTITION BY score_name ORDER BY score DESC, sk_id_curr) - 1)
            // count(*) OVER (PARTITION BY score_name) + 1 AS band
    FROM application_train UNPIVOT (score FOR score_name IN (ext_score_1, ext_score_2, ext_score_3))
    WHERE target IN (0, 1) AND isfinite(score)
),
bands AS (
    SELECT
        score_name,
        band::INT AS band,
        count(*) AS row_count,
        sum(target)::BIGINT AS default_count,
        min(score) AS min_score,
        max(score) AS max_score,
        avg(score) AS mean_score,
        avg(target) AS default_rate
    FROM banded
    GROUP BY ALL
)
SELECT
    *,
    default_rate / nullif(sum(default_count) OVER whole / sum(row_count) OVER whole, 0) AS lift,
    sum(default_count) OVER (whole ORDER BY band) / nullif(sum(default_count) OVER whole, 0) AS captured_share
FROM bands
WINDOW whole AS (PARTITION BY score_name)
