SELECT brand, report, CAST(run_at + INTERVAL 330 MINUTE AS DATE) AS run_date,
    count(*) AS responses, count(*) FILTER (class = 'throttled') AS throttled,
    ((2000000 * throttled + responses) // nullif(2 * responses, 0) * 0.0001)::DECIMAL(18, 4) AS throttled_pct,
    sum(CASE WHEN class <> 'throttled' OR attempt >= 8 THEN 0
        WHEN regexp_full_match(retry_after, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(retry_after AS DOUBLE) > 0
            THEN TRY_CAST(retry_after AS DOUBLE)
        ELSE least(greatest(pow(2, attempt - 1), 2), 30) END) AS wait_seconds,
    max(attempt) AS max_attempt
FROM report_responses
GROUP BY 1, 2, 3
