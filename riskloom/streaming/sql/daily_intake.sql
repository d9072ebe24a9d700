WITH lines AS (
    SELECT
        sent_at::DATE AS sent_date,
        verdict,
        sk_id_curr,
        min(sent_at::DATE) OVER (PARTITION BY sk_id_curr) AS first_date
    FROM {{csv_typed_scan}} JOIN application_lines USING (line_id)
)
SELECT
    sent_date,
    count(*) AS line_count,
    count(*) FILTER (verdict = 'ok') AS ok_count,
    count(*) FILTER (verdict = 'bad_shape') AS bad_shape_count,
    count(*) FILTER (verdict = 'bad_number') AS bad_number_count,
    count(*) FILTER (verdict = 'no_id') AS no_id_count,
    count(DISTINCT sk_id_curr) AS applicant_count,
    count(DISTINCT sk_id_curr) FILTER (sent_date = first_date) AS new_applicant_count
FROM lines
GROUP BY sent_date
