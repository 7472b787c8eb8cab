SELECT brand, date, sessions, sessions - after_run - arrived_late AS seen, after_run, arrived_late,
    ((2000000 * (after_run + arrived_late) + sessions) // nullif(2 * sessions, 0) * 0.0001)::DECIMAL(18, 4)
        AS missed_pct,
    settled_at
FROM (
    SELECT brand, date, count(*) AS sessions, count(*) FILTER (started_at >= last_run) AS after_run,
        count(*) FILTER (started_at < last_run AND received_at > last_run) AS arrived_late,
        max(received_at) AS settled_at
    FROM (SELECT *, date + TIME '17:30:00' AS last_run FROM visits)
    GROUP BY ALL
)
