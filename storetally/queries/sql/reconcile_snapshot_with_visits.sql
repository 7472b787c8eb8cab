WITH paths AS (
    SELECT brand, date, count(snapshot_id) AS stored_rows, coalesce(sum(visit_count), 0) AS kept,
        count(session_id) AS actual
    FROM (SELECT * FROM stored_facts UNION ALL BY NAME SELECT * FROM visits WHERE landing_page_path <> '')
    GROUP BY brand, date, landing_page_path
)
SELECT brand, date, sum(stored_rows) > 0 AS stored, sum(kept)::BIGINT AS stored_sessions,
    sum(actual)::BIGINT AS actual_sessions, count(*) FILTER (kept < actual) AS paths_under,
    count(*) FILTER (kept > actual) AS paths_over, sum(abs(kept - actual))::BIGINT AS absolute_gap
FROM paths
GROUP BY ALL
