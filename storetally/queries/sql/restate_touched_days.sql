SELECT brand, date,
    count(session_id) FILTER (arrived > TIMESTAMP '2025-11-10 17:30:00') AS new_sessions,
    count(order_id) FILTER (arrived > TIMESTAMP '2025-11-10 17:30:00') AS new_lines,
    count(session_id) AS sessions, count(*) FILTER (added_to_cart) AS sessions_with_cart_additions,
    count(DISTINCT order_id) AS orders
FROM (
    SELECT brand, date, session_id, added_to_cart, received_at AS arrived FROM visits
    UNION ALL BY NAME
    SELECT brand, date, order_id, loaded_at AS arrived FROM sales_lines
)
GROUP BY brand, date
HAVING new_sessions + new_lines > 0
