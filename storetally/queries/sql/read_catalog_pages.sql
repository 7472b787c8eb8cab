WITH RECURSIVE recorded AS (
    SELECT *, row_number() OVER (PARTITION BY brand, run_at, request_url ORDER BY page, attempt) AS turn
    FROM catalog_responses
), asked AS (
    SELECT brand, run_at, max(request_url) FILTER (page = 1 AND attempt = 1) AS request_url,
        1::BIGINT AS turn, []::VARCHAR[] AS earlier
    FROM recorded
    GROUP BY brand, run_at
    UNION ALL
    SELECT brand, run_at, target, 1 + len(list_filter(visited, lambda url: url = target)), visited
    FROM (
        SELECT brand, run_at, if(ok, next_link, request_url) AS target, list_append(earlier, request_url) AS visited
        FROM asked JOIN recorded USING (brand, run_at, request_url, turn)
        WHERE status = 429 OR (ok AND len(entries) > 0 AND next_link IS NOT NULL)
    )
)
SELECT brand, run_at,
    arg_max(CASE WHEN ok IS NULL THEN 'missing' WHEN ok THEN 'complete' ELSE 'failed' END, len(earlier)) AS outcome,
    count(ok) AS requests, count(*) FILTER (ok) AS pages, coalesce(sum(len(entries)) FILTER (ok), 0)::BIGINT AS products
FROM asked LEFT JOIN recorded USING (brand, run_at, request_url, turn)
GROUP BY ALL
