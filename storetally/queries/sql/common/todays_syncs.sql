-- Each configured brand's latest complete sync of today.
SELECT brand, max(run_at) AS run_at
FROM whole_sync_pages
WHERE CAST(run_at + INTERVAL 330 MINUTE AS DATE) = DATE '2025-11-11' AND brand IN (SELECT brand FROM configured)
GROUP BY ALL
