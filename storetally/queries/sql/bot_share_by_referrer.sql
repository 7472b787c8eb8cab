WITH tallies AS (
    SELECT brand, nullif(referrer_name, '') AS referrer_name,
        count(*) FILTER (class = 'human') AS humans, count(*) FILTER (class = 'bot') AS bots, count(*) AS everyone,
        count(*) FILTER (class = 'human' AND added_to_cart) AS human_carts,
        count(*) FILTER (class IN ('human', 'bot') AND added_to_cart) AS carts
    FROM (SELECT DISTINCT *, human_or_bot_session AS class FROM store_sessions)
    GROUP BY 1, 2
)
SELECT brand, referrer_name, humans AS human_sessions, bots AS bot_sessions,
    everyone - humans - bots AS excluded_sessions,
    ((2000000 * bots + (humans + bots)) // nullif(2 * (humans + bots), 0) * 0.0001)::DECIMAL(18, 4) AS bot_share_pct,
    ((2000000 * carts + (humans + bots)) // nullif(2 * (humans + bots), 0) * 0.0001)::DECIMAL(18, 4)
        AS reported_cart_pct,
    ((2000000 * human_carts + humans) // nullif(2 * humans, 0) * 0.0001)::DECIMAL(18, 4) AS human_cart_pct
FROM tallies
