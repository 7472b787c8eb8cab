-- Distinct analytics responses, classified and parsed.
SELECT * EXCLUDE (report_date, body, doc), report_date AS date,
    CASE
        WHEN status = 429 OR list_contains(json_extract_string(doc, '$.errors[*].extensions.code'), 'THROTTLED')
            THEN 'throttled'
        WHEN status IS DISTINCT FROM 200 OR json_array_length(doc, '$.errors') > 0 THEN 'failed'
        WHEN json_type(doc, '$.data.reportQuery.tableData') = 'OBJECT'
            AND coalesce(json_array_length(doc, '$.data.reportQuery.parseErrors'), 0) = 0 THEN 'ok'
        ELSE 'rejected'
    END AS class,
    json_extract_string(doc, '$.data.reportQuery.tableData.columns[*].name') AS column_names,
    list_filter(
        coalesce(json_extract(doc, '$.data.reportQuery.tableData.rows[*]'), []),
        lambda entry: json_type(entry) IN ('OBJECT', 'ARRAY')
    ) AS entries
FROM (SELECT DISTINCT *, if(json_valid(body), body, NULL) AS doc FROM report_pages)
