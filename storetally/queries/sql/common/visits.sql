-- Distinct counted visits, with their local date and hour.
SELECT DISTINCT *,
    CAST(started_at + INTERVAL 330 MINUTE AS DATE) AS date,
    CAST(hour(started_at + INTERVAL 330 MINUTE) AS INT) AS hour,
    if(landing_page_path = '/', '/', rtrim(landing_page_path, '/')) AS path_key
FROM store_sessions
WHERE human_or_bot_session IN ('human', 'bot')
