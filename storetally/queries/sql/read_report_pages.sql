WITH RECURSIVE asked AS (
    SELECT DISTINCT brand, date, report, run_at, 0 AS page_offset, 1 AS attempt FROM report_responses
    UNION ALL
    SELECT brand, date, report, run_at, page_offset + if(class = 'ok', 1000, 0), if(class = 'ok', 1, attempt + 1)
    FROM asked JOIN report_responses USING (brand, date, report, run_at, page_offset, attempt)
    WHERE (class = 'throttled' AND attempt < 8) OR (class = 'ok' AND len(entries) >= 1000)
)
SELECT brand, date, report, run_at,
    arg_max(
        CASE WHEN class IS NULL THEN 'missing' WHEN class = 'ok' THEN 'complete'
            WHEN class = 'throttled' THEN 'gave_up' ELSE 'failed' END,
        (page_offset, attempt)
    ) AS outcome,
    count(class) AS requests, count(*) FILTER (class = 'ok') AS pages,
    coalesce(sum(len(entries)) FILTER (class = 'ok'), 0)::BIGINT AS row_count
FROM asked LEFT JOIN report_responses USING (brand, date, report, run_at, page_offset, attempt)
GROUP BY ALL
