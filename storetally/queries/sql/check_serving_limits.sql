WITH checked AS (
    SELECT brand, date, landing_page_path, [
        if(landing_page_path = '', 'empty_path', NULL),
        if(length(landing_page_path) > 500, 'long_path', NULL),
        if(length(landing_page_type) > 100, 'long_page_type', NULL),
        if(greatest(length(utm_source), length(utm_medium), length(utm_campaign), length(utm_content),
            length(utm_term), length(referrer_name)) > 255, 'long_tag', NULL),
        if(count(DISTINCT landing_page_path) OVER (PARTITION BY brand, date, left(landing_page_path, 200)) > 1,
            'path_prefix_clash', NULL)
    ] AS rules
    FROM visits
)
SELECT brand, date, rule, count(*) AS sessions, count(DISTINCT landing_page_path) AS paths
FROM (SELECT *, unnest(rules) AS rule FROM checked)
WHERE rule IS NOT NULL
GROUP BY ALL
