WITH cells AS (
    FROM (
        SELECT origin, sk_id_curr, target, COLUMNS('^(cnt|day|own|region|flag_id|amt|ext|income|annuity)_')::DOUBLE
        FROM {{application_features}}
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (origin, sk_id_curr, target))))
),
bounds AS (
    SELECT feature, min(value) AS low, max(value) AS high
    FROM cells
    WHERE target IS NOT NULL AND isfinite(value)
    GROUP BY feature
)
SELECT
    origin,
    sk_id_curr,
    feature,
    CASE WHEN value IS NULL THEN low - 1 WHEN isfinite(value) THEN value WHEN value > 0 THEN high ELSE low END
        AS feature_value,
    CASE WHEN value IS NULL THEN 'filled' WHEN isfinite(value) THEN 'kept' ELSE 'clipped' END AS treatment
FROM cells JOIN bounds USING (feature)
