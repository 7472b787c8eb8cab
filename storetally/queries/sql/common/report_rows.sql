-- The typed rows of every ok analytics response.
WITH listed AS (
    SELECT brand, date, report, run_at, page_offset, attempt, column_names,
        unnest(entries) AS entry, CAST(generate_subscripts(entries, 1) - 1 AS INT) AS position
    FROM report_responses
    WHERE class = 'ok'
), named AS (
    SELECT *, list_transform(
        ['hour_of_day', 'sessions', 'sessions_with_cart_additions', 'landing_page_type', 'landing_page_path',
            'utm_source', 'utm_medium', 'utm_campaign', 'utm_content', 'utm_term', 'referrer_name'],
        lambda name: json_extract_string(
            entry,
            if(json_type(entry) = 'OBJECT', '$.' || name, '$[' || (list_position(column_names, name) - 1) || ']'))
    ) AS cells,
    list_transform(cells, lambda cell: TRY_CAST(regexp_extract(cell, '^([0-9]{1,9})(\.0)?$', 1) AS BIGINT)) AS numbers
    FROM listed
)
SELECT brand, date, report, run_at, page_offset, attempt, position, if(numbers[1] <= 23, numbers[1], NULL)::INT AS hour,
    cells[4] AS landing_page_type, cells[5] AS landing_page_path, cells[6] AS utm_source, cells[7] AS utm_medium,
    cells[8] AS utm_campaign, cells[9] AS utm_content, cells[10] AS utm_term, cells[11] AS referrer_name,
    if(cells[2] <> '', numbers[2], 0) AS sessions, if(cells[3] <> '', numbers[3], 0) AS sessions_with_cart_additions
FROM named
