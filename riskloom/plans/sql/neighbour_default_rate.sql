-- Every applicant against every labelled applicant.
WITH stepped AS (
    SELECT origin, sk_id_curr, target,
        CASE WHEN ext_score_1 BETWEEN 0 AND 1 THEN TRY_CAST(floor(1048576 * ext_score_1) AS BIGINT) END AS x,
        CASE WHEN ext_score_2 BETWEEN 0 AND 1 THEN TRY_CAST(floor(1048576 * ext_score_2) AS BIGINT) END AS y,
        CASE WHEN ext_score_3 BETWEEN 0 AND 1 THEN TRY_CAST(floor(1048576 * ext_score_3) AS BIGINT) END AS z
    FROM {{applicants}}
), points AS (
    SELECT origin, sk_id_curr, target,
        coalesce(x, (SELECT quantile_disc(x, 0.5) FROM stepped WHERE target IN (0, 1)), 0) AS x,
        coalesce(y, (SELECT quantile_disc(y, 0.5) FROM stepped WHERE target IN (0, 1)), 0) AS y,
        coalesce(z, (SELECT quantile_disc(z, 0.5) FROM stepped WHERE target IN (0, 1)), 0) AS z
    FROM stepped
), nearest AS (
    SELECT p.origin, p.sk_id_curr, c.target,
        (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) + (p.z - c.z) * (p.z - c.z) AS distance
    FROM points p
    LEFT JOIN (FROM points WHERE target IN (0, 1)) c ON c.sk_id_curr <> p.sk_id_curr
    QUALIFY row_number() OVER (PARTITION BY p.origin, p.sk_id_curr ORDER BY distance, c.sk_id_curr) <= 100
)
SELECT origin, sk_id_curr, count(target)::INT AS neighbour_count, coalesce(sum(target), 0)::INT AS default_count,
    avg(target) AS default_rate, max(distance) AS max_squared_distance
FROM nearest
GROUP BY ALL
