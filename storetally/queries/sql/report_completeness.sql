WITH tallies AS (
    SELECT brand, date, report, run_at,
        count(*) FILTER (class = 'ok') AS ok_responses, count(*) FILTER (class = 'throttled') AS throttled_responses,
        count(*) FILTER (class = 'failed') AS failed_responses,
        count(*) FILTER (class = 'rejected') AS rejected_responses
    FROM report_responses
    GROUP BY ALL
), sizes AS (
    SELECT brand, date, report, run_at, sum(size)::BIGINT AS row_count FROM whole_fetch_pages GROUP BY ALL
)
SELECT tallies.*, row_count IS NOT NULL AS complete, row_count, chosen_fetches.brand IS NOT NULL AS chosen
FROM tallies
LEFT JOIN sizes USING (brand, date, report, run_at)
LEFT JOIN chosen_fetches USING (brand, date, report, run_at)
