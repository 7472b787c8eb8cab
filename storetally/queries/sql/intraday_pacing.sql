WITH running AS (
    SELECT brand, date, hour, count(session_id) AS sessions,
        (sum(count(session_id)) OVER (PARTITION BY brand, date ORDER BY hour))::BIGINT AS running_sessions
    FROM (SELECT *, unnest((SELECT list(DISTINCT brand) FROM visits)) AS brand FROM season_hours)
    LEFT JOIN visits USING (brand, date, hour)
    GROUP BY brand, date, hour
)
SELECT *, ((2000000 * running_sessions + running_last_week)
    // nullif(2 * running_last_week, 0) * 0.0001)::DECIMAL(18, 4)
    AS pace_pct
FROM running
LEFT JOIN (SELECT brand, date + 7 AS date, hour, running_sessions AS running_last_week FROM running)
    USING (brand, date, hour)
