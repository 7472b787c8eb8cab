-- The responses that make up complete fetches.
WITH counted AS (
    SELECT brand, date, report, run_at, page_offset, min(attempt) AS attempt, arg_min(len(entries), attempt) AS size
    FROM report_responses
    WHERE class = 'ok' AND page_offset >= 0 AND page_offset % 1000 = 0
    GROUP BY ALL
), ended AS (
    SELECT *, min(page_offset) FILTER (size < 1000) OVER (PARTITION BY brand, date, report, run_at) AS last_offset
    FROM counted
)
SELECT * FROM ended
WHERE page_offset <= last_offset
QUALIFY count(*) OVER (PARTITION BY brand, date, report, run_at) = last_offset // 1000 + 1
