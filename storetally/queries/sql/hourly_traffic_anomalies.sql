WITH history AS (
    SELECT brand, date, hour, count(session_id) AS sessions,
        list(count(session_id)) OVER (
            PARTITION BY brand, hour ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS earlier
    FROM (SELECT *, unnest((SELECT list(DISTINCT brand) FROM visits)) AS brand FROM season_hours)
    LEFT JOIN visits USING (brand, date, hour)
    GROUP BY brand, date, hour
)
SELECT brand, date, hour, sessions, baseline,
    greatest(list_median(list_transform(earlier, lambda seen: abs(seen - baseline))), 1) AS spread,
    (sessions - baseline) / spread AS score
FROM (SELECT *, list_median(earlier) AS baseline FROM history WHERE date >= DATE '2025-10-15')
WHERE abs(score) > 5
