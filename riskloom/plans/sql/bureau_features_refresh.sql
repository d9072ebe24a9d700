WITH updated AS MATERIALIZED (FROM {{bureau_update_merge}}),
affected AS (
    SELECT sk_id_curr FROM bureau SEMI JOIN bureau_updates USING (sk_id_bureau)
    UNION
    SELECT sk_id_curr FROM updated WHERE update_id IS NOT NULL
)
SELECT
    sk_id_curr,
    segment,
    EXISTS (FROM affected WHERE sk_id_curr = features.sk_id_curr) AS refreshed,
    * EXCLUDE (sk_id_curr, segment)
FROM (WITH bureau AS (FROM updated) FROM {{bureau_features}}) AS features
