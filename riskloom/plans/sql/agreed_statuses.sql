-- The months of a credit whose reports agree.
SELECT sk_id_bureau, mos_bal, any_value(status) AS status
FROM bureau_balance
WHERE COLUMNS(*) IS NOT NULL
GROUP BY sk_id_bureau, mos_bal
HAVING count(DISTINCT bureau_balance.status) = 1
