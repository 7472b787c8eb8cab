WITH repeated AS (
    SELECT brand, date, report, run_at, count(*) AS listings, count(DISTINCT page_offset) AS pages,
        sum(visit_count) - max(visit_count) AS surplus
    FROM sound_rows
    WHERE report IN ('daily_dims', 'hourly_dims')
    GROUP BY brand, date, report, run_at, hour, landing_page_type, landing_page_path,
        utm_source, utm_medium, utm_campaign, utm_content, utm_term, referrer_name
    HAVING listings > 1
)
SELECT brand, date, report, run_at, count(*) AS repeated_groups, count(*) FILTER (pages > 1) AS groups_across_pages,
    sum(listings - 1)::BIGINT AS surplus_rows, sum(surplus)::BIGINT AS surplus_sessions
FROM repeated
GROUP BY ALL
