SELECT
    COLUMNS(lambda name: NOT regexp_matches(name, '^(buro|act|cls|prev|apr|ref|pos|ins|cc)_')),
    [*COLUMNS('^buro_')]::DOUBLE[] AS buro_values,
    [*COLUMNS('^act_')]::DOUBLE[] AS act_values,
    [*COLUMNS('^cls_')]::DOUBLE[] AS cls_values,
    [*COLUMNS('^prev_')]::DOUBLE[] AS prev_values,
    [*COLUMNS('^apr_')]::DOUBLE[] AS apr_values,
    [*COLUMNS('^ref_')]::DOUBLE[] AS ref_values,
    [*COLUMNS('^pos_')]::DOUBLE[] AS pos_values,
    [*COLUMNS('^ins_')]::DOUBLE[] AS ins_values,
    [*COLUMNS('^cc_')]::DOUBLE[] AS cc_values
FROM {{numeric_matrix}}
