WITH reported AS (
    SELECT * FROM sound_rows
    WHERE report = 'hourly_totals'
    QUALIFY row_number() OVER (PARTITION BY brand, date, hour ORDER BY page_offset DESC, position DESC) = 1
)
SELECT brand, date, hour, coalesce(visit_count, 0) AS number_of_sessions,
    coalesce(cart_count, 0) AS number_of_atc_sessions, NULL::BIGINT AS adjusted_number_of_sessions
FROM chosen_fetches
JOIN configured USING (brand)
JOIN season_hours USING (date)
LEFT JOIN reported USING (brand, date, hour)
WHERE chosen_fetches.report = 'hourly_totals'
