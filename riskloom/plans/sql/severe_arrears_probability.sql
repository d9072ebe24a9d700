WITH RECURSIVE rates AS (FROM {{bureau_roll_rates}} WHERE from_status <> '5'),
-- The chance of first arriving at '5' after exactly this many moves.
arrivals (moves, status, chance) AS (
    SELECT 0, '5', 1::DOUBLE
    UNION ALL
    SELECT moves + 1, from_status, sum(roll_rate * chance)
    FROM arrivals JOIN rates ON to_status = status
    WHERE moves < 12
    GROUP BY moves, from_status
),
latest AS (
    SELECT sk_id_bureau, max(mos_bal) AS last_month, arg_max(status, mos_bal) AS last_status
    FROM {{agreed_statuses}}
    GROUP BY sk_id_bureau
)
SELECT latest.*, coalesce(sum(chance), 0) AS severe_probability
FROM latest LEFT JOIN arrivals ON status = last_status
GROUP BY ALL
