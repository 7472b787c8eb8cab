-- The responses that make up complete syncs.
WITH counted AS (
    SELECT brand, run_at, page, min(attempt) AS attempt, arg_min(len(entries) = 0 OR next_link IS NULL, attempt) AS ends
    FROM catalog_responses
    WHERE ok AND page >= 1
    GROUP BY ALL
), ended AS (
    SELECT *, min(page) FILTER (ends) OVER (PARTITION BY brand, run_at) AS last_page FROM counted
)
SELECT * FROM ended WHERE page <= last_page QUALIFY count(*) OVER (PARTITION BY brand, run_at) = last_page
