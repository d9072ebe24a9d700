WITH numbers AS (
    SELECT origin, column_name, if(isnan(value), NULL, value) AS value
    FROM (SELECT origin, COLUMNS('^(cnt|day|own|region|flag_id|amt|ext)_')::DOUBLE FROM {{applicants}})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (origin))))
),
sorted AS (
    SELECT column_name, list(value ORDER BY value) AS seen
    FROM numbers
    WHERE origin = 'train' AND value IS NOT NULL
    GROUP BY column_name
),
cuts AS (
    SELECT column_name, list_distinct([seen[(k * len(seen) + 9) // 10] FOR k IN range(1, 10)]) AS edges FROM sorted
),
binned AS (
    SELECT
        origin,
        column_name,
        if(value IS NULL, NULL, len([edge FOR edge IN coalesce(edges, []) IF edge < value]))::VARCHAR AS bin
    FROM numbers LEFT JOIN cuts USING (column_name)
    UNION ALL
    SELECT origin, column_name, bin
    FROM {{applicants}} UNPIVOT INCLUDE NULLS (bin FOR column_name IN (COLUMNS('^(name|code|flag_own)_|_type$')))
),
shares AS (
    SELECT
        column_name,
        bin,
        count(*) FILTER (origin = 'train') / (SELECT nullif(count(*), 0) FROM application_train) AS in_train,
        count(*) FILTER (origin = 'test') / (SELECT nullif(count(*), 0) FROM application_test) AS in_test
    FROM binned
    GROUP BY column_name, bin
),
raised AS (SELECT *, if(in_train < 1e-4, 1e-4, in_train) AS a, if(in_test < 1e-4, 1e-4, in_test) AS b FROM shares)
SELECT
    column_name,
    count(*)::INT AS bin_count,
    sum((b - a) * ln(b / a)) AS psi,
    sum(in_train * (bin IS NULL)::INT) AS train_missing,
    sum(in_test * (bin IS NULL)::INT) AS test_missing
FROM raised
GROUP BY column_name
