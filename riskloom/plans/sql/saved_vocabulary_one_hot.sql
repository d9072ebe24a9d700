WITH cells AS (FROM {{applicant_categories}}),
levels AS (SELECT DISTINCT place, level AS known FROM cells WHERE origin = 'train' AND level IS NOT NULL),
encoded AS (
    SELECT sk_id_curr, list((level IS NOT DISTINCT FROM known)::INT ORDER BY place, known) AS indicators
    FROM cells JOIN levels USING (place)
    WHERE origin = 'test'
    GROUP BY sk_id_curr
),
counted AS (
    SELECT
        sk_id_curr,
        count(*) FILTER (level IS NULL)::INT AS missing_count,
        count(*) FILTER (level IS NOT NULL AND known IS NULL)::INT AS unseen_count
    FROM cells LEFT JOIN levels ON cells.place = levels.place AND level = known
    WHERE origin = 'test'
    GROUP BY sk_id_curr
)
SELECT sk_id_curr, coalesce(indicators, []) AS indicators, missing_count, unseen_count
FROM counted LEFT JOIN encoded USING (sk_id_curr)
