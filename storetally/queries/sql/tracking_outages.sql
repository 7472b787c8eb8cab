WITH silent AS (
    SELECT brand, date, hour, (date - DATE '2025-10-01') * 24 + hour
        - row_number() OVER (PARTITION BY brand ORDER BY date, hour) AS gap
    FROM (SELECT *, unnest((SELECT list(DISTINCT brand) FROM order_lines)) AS brand FROM season_hours)
    ANTI JOIN visits USING (brand, date, hour)
)
SELECT brand, min(date) AS start_date, arg_min(hour, (date, hour)) AS start_hour,
    count(DISTINCT (date, hour))::INT AS hours, count(DISTINCT order_id) AS orders
FROM silent LEFT JOIN sales_lines USING (brand, date, hour)
GROUP BY brand, gap
HAVING hours >= 3 AND orders > 0
