SELECT page.brand, report_date AS date, page.report, if(page.run_at < chosen.run_at, 'archive', 'live') AS store,
    count(DISTINCT page.run_at) AS fetches, max(page.run_at) AS last_run_at, count(*) AS responses,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT DISTINCT * FROM report_pages) page
LEFT JOIN chosen_fetches chosen
    ON chosen.brand = page.brand AND chosen.date = report_date AND chosen.report = page.report
GROUP BY ALL
