SELECT brand, date, hour, (row_number() OVER (PARTITION BY brand, date ORDER BY hour))::INT AS position,
    count(*) AS sessions, count(*) FILTER (added_to_cart) AS sessions_with_cart_additions
FROM (
    SELECT brand, added_to_cart, timezone('America/New_York', timezone('UTC', started_at)) AS wall_clock,
        CAST(wall_clock AS DATE) AS date, CAST(hour(wall_clock) AS INT) AS hour
    FROM visits
)
GROUP BY brand, date, hour
