WITH months AS (FROM {{agreed_statuses}})
SELECT
    a.status AS from_status,
    b.status AS to_status,
    count(*) AS transition_count,
    count(DISTINCT a.sk_id_bureau) AS credit_count,
    count(*) / sum(count(*)) OVER (PARTITION BY a.status) AS roll_rate
FROM months AS a JOIN months AS b ON a.sk_id_bureau = b.sk_id_bureau AND b.mos_bal = a.mos_bal + 1
GROUP BY a.status, b.status
