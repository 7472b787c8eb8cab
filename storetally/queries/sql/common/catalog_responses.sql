-- Distinct catalogue responses, parsed.
SELECT * EXCLUDE (body, doc), coalesce(status = 200 AND json_type(doc) = 'OBJECT', false) AS ok,
    coalesce(json_extract(doc, '$.products[*]'), []) AS entries,
    nullif(regexp_extract(
        list_filter(string_split(link, ','), lambda part: contains(part, 'rel="next"'))[1], '<([^>]+)>', 1), ''
    ) AS next_link
FROM (SELECT DISTINCT *, if(json_valid(body), body, NULL) AS doc FROM catalog_pages)
