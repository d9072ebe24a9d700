-- The feature matrix without its category columns.
WITH credits AS (FROM {{bureau_features}}), earlier AS (FROM {{previous_application_features}})
FROM (SELECT COLUMNS(lambda name: NOT ends_with(name, '_nan')) FROM {{application_features}})
LEFT JOIN (SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr, segment)) AS 'buro_\0' FROM credits WHERE segment = 'buro')
    USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr, segment)) AS 'act_\0' FROM credits WHERE segment = 'act')
    USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr, segment)) AS 'cls_\0' FROM credits WHERE segment = 'cls')
    USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr, segment)) AS 'prev_\0' FROM earlier WHERE segment = 'prev')
    USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr, segment)) AS 'apr_\0' FROM earlier WHERE segment = 'apr')
    USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr, segment)) AS 'ref_\0' FROM earlier WHERE segment = 'ref')
    USING (sk_id_curr)
LEFT JOIN (SELECT COLUMNS(lambda name: NOT contains(name, 'name_k_stat')) FROM {{pos_cash_features}}) USING (sk_id_curr)
LEFT JOIN {{installment_features}} USING (sk_id_curr)
LEFT JOIN {{card_features}} USING (sk_id_curr)
