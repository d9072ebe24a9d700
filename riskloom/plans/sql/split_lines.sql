-- Delivered lines with their unquoted fields, null if the quoting is broken, and those fields' non-missing values.
WITH split AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM application_lines
)
SELECT
    *,
    [
        if(
            field IN (
                '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A',
                '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
            ),
            NULL,
            field
        )
        FOR field IN fields
    ] AS texts
FROM split
