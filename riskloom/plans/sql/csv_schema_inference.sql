WITH readable AS (FROM {{split_lines}} WHERE line_text <> '' AND fields IS NOT NULL),
headers AS (
    SELECT file_name, len(fields) AS width, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS column_name
    FROM readable
    WHERE line_no = 0
),
cells AS (
    SELECT headers.file_name, field_no, column_name, line_no, texts[field_no] AS value
    FROM headers LEFT JOIN readable ON headers.file_name = readable.file_name AND line_no > 0 AND len(fields) <= width
)
SELECT
    file_name,
    field_no::INT AS field_no,
    column_name,
    CASE
        WHEN count(value) = count(line_no) AND bool_and(regexp_full_match(value, '[+-]?[0-9]{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) IS NOT FALSE THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS value_count,
    count(line_no) - count(value) AS missing_count
FROM cells
GROUP BY file_name, field_no, column_name
