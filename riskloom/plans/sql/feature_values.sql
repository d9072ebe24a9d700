-- One row per application and numeric feature.
FROM (
    SELECT origin, sk_id_curr, target, COLUMNS(* EXCLUDE (origin, sk_id_curr, target))::DOUBLE FROM {{numeric_matrix}}
)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (origin, sk_id_curr, target))))
