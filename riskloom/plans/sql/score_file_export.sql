SELECT sk_id_curr, list_avg([score FOR score IN [ext_score_1, ext_score_2, ext_score_3] IF isfinite(score)]) AS target
FROM application_test
