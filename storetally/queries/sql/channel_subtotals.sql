WITH labelled AS (
    SELECT brand, added_to_cart, coalesce(nullif(utm_source, ''), '(none)') AS utm_source,
        coalesce(nullif(utm_medium, ''), '(none)') AS utm_medium,
        coalesce(nullif(utm_campaign, ''), '(none)') AS utm_campaign
    FROM visits
), subtotals AS (
    SELECT brand, (3 - bit_count(grouping(utm_source, utm_medium, utm_campaign)))::INT AS depth,
        utm_source, utm_medium, utm_campaign,
        count(*) AS sessions, count(*) FILTER (added_to_cart) AS sessions_with_cart_additions
    FROM labelled
    GROUP BY brand, ROLLUP (utm_source, utm_medium, utm_campaign)
)
SELECT subtotals.*,
    ((2000000 * sessions_with_cart_additions + sessions) // nullif(2 * sessions, 0) * 0.0001)::DECIMAL(18, 4)
        AS add_to_cart_rate_pct,
    ((2000000 * sessions + total) // nullif(2 * total, 0) * 0.0001)::DECIMAL(18, 4) AS share_pct
FROM subtotals JOIN (SELECT brand, count(*) AS total FROM labelled GROUP BY ALL) USING (brand)
